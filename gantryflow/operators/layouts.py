"""Parse daily files using the record layout inferred from each file's header."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    least,
    lit,
    nullif,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
)

from gantryflow.functions.clock import at_second_of_day
from gantryflow.functions.records import (
    TEXT,
    FieldType,
    RecordLayout,
    file_day,
    parse_clock,
    decode_record,
)
from gantryflow.operators.dimensions import broadcast_if_small
from gantryflow.operators.reads import READ_KEYS
from gantryflow.schemas import SIGHTING_RECORD

FILE_KEYS = ("source", "file_path")

# Accepted header names for each field, in English and Italian.
HEADER_ALIASES = {
    "plate": ("plate", "targa"),
    "gate": ("gate", "varco"),
    "lane": ("lane", "corsia"),
    "seen_at": ("seen_at", "timestamp"),
    "country": ("country", "nazione"),
}


def parse_header_layout(header: str) -> RecordLayout:
    """Build the layout for files with this header and full timestamps. Missing fields are null."""
    separator = ";" if ";" in header else ","
    header_names = header.split(separator)
    field_types = SIGHTING_RECORD.fields
    field_by_alias = {
        alias: name for name, aliases in HEADER_ALIASES.items() for alias in aliases
    }
    fields = {}
    for index, header_name in enumerate(header_names):
        name = field_by_alias.get(header_name.strip(" ").lower())
        fields |= (
            {name: field_types[name]}
            if name and name not in fields
            else {f"other_{index}": TEXT}
        )
    missing_fields = {
        name: _null_field_type(field_type)
        for name, field_type in field_types.items()
        if name not in fields
    }
    return RecordLayout(separator, fields | missing_fields, header_names[0])


def infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` (its first line), ``separator`` and field positions.

    Header matching ignores ASCII case and surrounding spaces, and uses the leftmost match.
    ``usable`` is true if the plate, gate and timestamp columns are all present.
    """
    header = decode_record(F.min(struct("line_id", "line_text"))["line_text"])
    separator = when(col("header").contains(";"), ";").otherwise(",")
    lowercase_header = translate("header", ascii_uppercase, ascii_lowercase)
    header_names = transform(
        split(lowercase_header, separator), lambda header_name: trim(header_name)
    )

    def find_field_index(name: str) -> Column:
        positions = (
            nullif(array_position(header_names, alias), lit(0))
            for alias in HEADER_ALIASES[name]
        )
        return (least(*positions) - 1).cast("int").alias(name)

    return (
        lines.groupBy(*FILE_KEYS)
        .agg(F.min("line_id").alias("header_id"), header.alias("header"))
        .withColumns(
            {
                "separator": separator,
                "places": struct(*map(find_field_index, HEADER_ALIASES)),
            }
        )
        .withColumn("file_day", file_day("file_path"))
        .withColumn(
            "usable", least(*(isnotnull(f"places.{name}") for name in READ_KEYS))
        )
    )


def decode_by_layout(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse the lines after each file's header into typed fields and add ``file_day``.

    ``seen_at`` is parsed as a full timestamp, falling back to a time of day on the file's date.
    """

    def get_raw_field(name: str) -> Column:
        return get("texts", col(f"places.{name}"))

    fields = {
        name: field_type.parse(get_raw_field(name))
        for name, field_type in SIGHTING_RECORD.fields.items()
    }
    file_day_timestamp = at_second_of_day(
        "file_day", parse_clock(get_raw_field("seen_at"))
    )
    fields["seen_at"] = coalesce(fields["seen_at"], file_day_timestamp)
    return (
        lines.join(broadcast_if_small(layouts.drop("header")), list(FILE_KEYS))
        .filter(col("line_id") != col("header_id"))
        .withColumn("texts", split(decode_record("line_text"), col("separator")))
        .select(
            *lines.columns,
            "file_day",
            *(field.alias(name) for name, field in fields.items()),
        )
    )


def _null_field_type(field_type: FieldType) -> FieldType:
    return FieldType(lambda _: field_type.parse(lit("")), field_type.format)
