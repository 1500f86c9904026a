"""Parse and serialize the delimited text records in messages and day files.

Records are split on every separator, with no quoting or trimming. A missing, empty or malformed
field decodes to null without affecting the other fields. Spark's CSV parser is far more
permissive (signs, exponents, quotes, partial dates) and fills in today's date for time-only
values, so fields are validated here instead, using only built-in expressions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    format_string,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    timestamp_seconds,
    try_validate_utf8,
    when,
)

from gantryflow.functions.clock import format_time_of_day, second_of_day, time_text

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

INTEGER_PATTERN = "[0-9]{1,18}"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(\.[0-9]+)?"
# Reject year 0000: it is not a valid calendar year, but Spark parses it as 1 BC.
YEAR_PATTERN = "(?!0000)[0-9]{4}"
DATE_PATTERN = YEAR_PATTERN + "-[0-9]{1,2}-[0-9]{1,2}"
CLOCK_PATTERN = "[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
FILE_DAY_PATTERN = r"[0-9]{1,2}\.[0-9]{1,2}\." + YEAR_PATTERN


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def parse_integer(text: Column) -> Column:
    """Parse one to eighteen ASCII digits as a bigint."""
    return _null_unless_matches(text, INTEGER_PATTERN).cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse an unsigned number with an optional fractional part as a double."""
    return _null_unless_matches(text, DECIMAL_PATTERN).cast("double")


def parse_time(text: Column) -> Column:
    """Parse a valid date and time, with optional zero padding, as a UTC timestamp."""
    validated = _null_unless_matches(text, f"{DATE_PATTERN} {CLOCK_PATTERN}")
    return concat(validated, lit("Z")).try_cast("timestamp")


def parse_clock(text: Column) -> Column:
    """Parse a time of day from 0:0:0 to 23:59:59 as seconds since midnight."""
    return second_of_day(parse_time(concat(lit("1970-01-01 "), text)))


def parse_text(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return when(text != "", text)


def format_decimal(number: Column) -> Column:
    """Format a double in fixed-point notation, even where Spark would use scientific notation."""
    text = number.cast("string")
    fixed_point = regexp_replace(
        format_string("%.30f", number), r"(\.[0-9]+?)0*\z", "$1"
    )
    return when(text.contains("E"), fixed_point).otherwise(text)


@dataclass(frozen=True)
class FieldType:
    """The text parser and formatter for a field type."""

    parse: Callable[[Column], Column]
    format: Callable[[Column], Column]


INTEGER = FieldType(parse_integer, lambda number: number.cast("string"))
DECIMAL = FieldType(parse_decimal, format_decimal)
TIME = FieldType(parse_time, time_text)
CLOCK = FieldType(
    parse_clock, lambda seconds: format_time_of_day(timestamp_seconds(seconds))
)
TEXT = FieldType(parse_text, lambda text: text)


def decode_record(raw_col: Column | str) -> Column:
    """Decode a payload or line, stripping one leading BOM and one trailing carriage return.

    Invalid UTF-8 yields null.
    """
    raw_col = col(raw_col) if isinstance(raw_col, str) else raw_col
    text = try_validate_utf8(raw_col.cast("string"))
    needs_strip = text.startswith(BYTE_ORDER_MARK) | text.endswith("\r")
    return when(
        needs_strip, regexp_replace(text, rf"\A{BYTE_ORDER_MARK}|\r\z", "")
    ).otherwise(text)


def file_day(path: Column | str) -> Column:
    """Parse the ``D.M.Y`` date prefix of a file name; return null if it is missing or invalid."""
    date_str = regexp_extract(
        substring_index(path, "/", -1), rf"\A{FILE_DAY_PATTERN}", 0
    )
    year = substring_index(date_str, ".", -1)
    day = substring_index(date_str, ".", 1)
    month = substring_index(substring_index(date_str, ".", 2), ".", -1)
    return concat_ws("-", year, month, day).try_cast("date")


def cleaned_file_name(day: Column) -> Column:
    """The name of a day's cleaned file, like ``04.03.2024_cleaned.csv``."""
    return date_format(day, "dd.MM.yyyy'_cleaned.csv'")


@dataclass(frozen=True)
class RecordLayout:
    """The schema of a delimited record: its separator and its ordered, typed fields.

    ``first_title`` is the first field's header label, if it differs from the field name.
    """

    separator: str
    fields: Mapping[str, FieldType]
    first_title: str | None = None

    @property
    def header(self) -> str:
        """The header line for files with this layout."""
        return self.separator.join(self.fields)

    def is_header(self, record: Column) -> Column:
        """Check whether a record's first field matches the first header label."""
        first_label = self.first_title or next(iter(self.fields))
        return substring_index(record, self.separator, 1) == first_label

    def split(self, record: Column) -> Column:
        """Split a record into string fields, leaving any extra fields in one trailing element."""
        return F.split(record, self.separator, len(self.fields) + 1)

    def field_text(self, raw_fields: Column, name: str) -> Column:
        """Return the named field from the output of ``split``; null if the record is too short."""
        return get(raw_fields, list(self.fields).index(name))

    def field(self, raw_col: str, name: str) -> Column:
        """Parse one field from the payload or line in ``raw_col``."""
        return self.fields[name].parse(
            self.field_text(self.split(decode_record(raw_col)), name)
        )

    def decode(
        self, df: DataFrame, raw_col: str, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Parse ``raw_col`` and add a typed column for each field in ``names`` (default: all)."""
        parsed_cols = [
            self.fields[name].parse(self.field_text(col("_texts"), name)).alias(name)
            for name in names or self.fields
        ]
        # The inline generator blocks predicate pushdown. Without it, every downstream filter
        # on a field would split and parse the record again.
        return (
            df.withColumn("_texts", self.split(decode_record(raw_col)))
            .select("*", inline(array(struct(*parsed_cols))))
            .drop("_texts")
        )

    def encode(self, **overrides: Column) -> Column:
        """Serialize a record, taking each field from ``overrides`` or the column of the same name.

        Nulls are written as empty fields.
        """
        formatted_fields = [
            coalesce(field_type.format(overrides.get(name, col(name))), lit(""))
            for name, field_type in self.fields.items()
        ]
        return concat_ws(self.separator, *formatted_fields)
