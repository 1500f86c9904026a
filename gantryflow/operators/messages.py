"""Decode batch or streaming messages into typed rows. Malformed messages never raise errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnull, size, when

from gantryflow.functions.records import decode_record
from gantryflow.operators.dimensions import broadcast_if_small
from gantryflow.operators.network import SEGMENT_KEYS
from gantryflow.operators.reads import drop_null_rows
from gantryflow.schemas import PAIR_RECORD, SIGHTING_RECORD

ARRIVAL_ORDER = ("received_at", "msg_id")


def decode_sightings(messages: DataFrame) -> DataFrame:
    """Decode every sighting message into a row, with nulls for fields that cannot be parsed."""
    decoded = SIGHTING_RECORD.decode(messages, "payload")
    return decoded.select("msg_id", *SIGHTING_RECORD.fields, "received_at")


def decode_pairs(messages: DataFrame) -> DataFrame:
    """Decode pair messages, dropping those with any field that cannot be parsed."""
    decoded = drop_null_rows(
        PAIR_RECORD.decode(messages, "payload"), *PAIR_RECORD.fields
    )
    return decoded.select(*PAIR_RECORD.fields, *ARRIVAL_ORDER)


def validate_sightings(messages: DataFrame, segments: DataFrame) -> DataFrame:
    """Decode sighting messages and add a rejection ``reason``: the first failed check, or null."""
    known_gates = segments.select(
        explode(array(*SEGMENT_KEYS)).alias("known_gate")
    ).distinct()
    record = col("record")
    raw_fields = col("texts")
    reason = (
        when(isnull("payload") | (record == ""), "empty")
        .when(record.isNull(), "encoding")
        .when(size(raw_fields) != len(SIGHTING_RECORD.fields), "field_count")
        .when(isnull("plate"), "plate")
        .when(isnull("gate"), "gate")
        .when(isnull("seen_at"), "seen_at")
        .when(
            isnull("lane") & (SIGHTING_RECORD.field_text(raw_fields, "lane") != ""),
            "lane",
        )
        .when(isnull("known_gate"), "unknown_gate")
    )
    return (
        SIGHTING_RECORD.decode(messages, "payload")
        .join(broadcast_if_small(known_gates), col("gate") == col("known_gate"), "left")
        .withColumn("record", decode_record("payload"))
        .withColumn("texts", SIGHTING_RECORD.split(record))
        .select(*messages.columns, *SIGHTING_RECORD.fields, reason.alias("reason"))
    )
