"""Validate manually entered segment sheets and upsert them into the segment table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    struct,
    translate,
    trim,
    when,
)

from gantryflow.operators.network import SEGMENT_KEYS

_LENGTH_PATTERN = r"\A[0-9]+([.,][0-9]+)?\z"


def validate_sheet(sheet: DataFrame) -> DataFrame:
    """Add the parsed ``length_km`` and the first rejection ``reason``, if any, to each row."""
    text = trim("length_text")
    length_km = when(
        text.rlike(_LENGTH_PATTERN), translate(text, ",", ".").cast("double")
    )
    reason = (
        when(isnull("entry_gate") | isnull("exit_gate"), "missing_gate")
        .when(col("entry_gate") == col("exit_gate"), "same_gate")
        .when(text.isNull() | (text == ""), "missing_length")
        .when(length_km.isNull(), "unreadable_length")
        .when(length_km == 0, "zero_length")
    )
    return sheet.withColumns({"length_km": length_km, "reason": reason})


def merge_sheet(segments: DataFrame, validated_sheet: DataFrame) -> DataFrame:
    """Upsert the last valid sheet row per entry gate into ``segments`` and add the ``outcome``."""
    updates = (
        validated_sheet.filter(isnull("reason"))
        .groupBy("entry_gate")
        .agg(F.max(struct("sheet_row", "exit_gate", "length_km")).alias("new"))
    )
    has_changed = (col("new.exit_gate") != col("exit_gate")) | (
        col("new.length_km") != col("length_km")
    )
    outcome = (
        when(isnull("exit_gate"), "inserted")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )
    return segments.join(updates, "entry_gate", "full").select(
        "entry_gate",
        coalesce("new.exit_gate", "exit_gate").alias("exit_gate"),
        coalesce("new.length_km", "length_km").alias("length_km"),
        "new.sheet_row",
        outcome.alias("outcome"),
    )


def shared_exits(segments: DataFrame) -> DataFrame:
    """Return segments that share an exit gate, which indicates a junction or a data entry error."""
    counts = segments.groupBy("exit_gate").agg(count("*").alias("segments_ending_here"))
    shared_gates = counts.filter(col("segments_ending_here") > 1)
    return segments.select(*SEGMENT_KEYS).join(shared_gates, "exit_gate")
