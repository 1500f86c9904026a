"""Read source locations as typed streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, greatest, isnotnull, struct, when

from gantryflow import schemas
from gantryflow.operators.messages import ARRIVAL_ORDER, decode_pairs
from gantryflow.operators.pairs import is_timed
from gantryflow.sources.feeds import FolderFeed, open_feed

_SIGHTING_FIELDS = tuple(schemas.SIGHTING_RECORD.fields)
_MESSAGES_OR_SIGHTINGS_SCHEMA = (
    f"{schemas.SIGHTINGS_SCHEMA}, msg_id bigint, payload binary"
)


def read_message_stream(spark: SparkSession, source: str) -> DataFrame:
    """Read a feed as a stream of raw messages."""
    return open_feed(spark, source).stream()


def read_pair_stream(spark: SparkSession, source: str) -> DataFrame:
    """Read a pair feed, skipping records that cannot be decoded."""
    return decode_pairs(read_message_stream(spark, source))


def read_timed_pair_stream(spark: SparkSession, source: str) -> DataFrame:
    """Read complete pairs with a positive travel time, without deduplicating them."""
    pairs = read_pair_stream(spark, source).select(*schemas.PAIR_RECORD.fields)
    return pairs.filter(is_timed())


def read_sighting_stream(
    spark: SparkSession, source: str, fields: Sequence[str] = _SIGHTING_FIELDS
) -> DataFrame:
    """Read typed sightings from a message feed or a folder of already typed rows.

    Returns ``fields`` followed by ``received_at`` and ``msg_id``, which may be null for typed rows.
    """
    feed = open_feed(spark, source)
    decode = schemas.SIGHTING_RECORD.decode
    if not isinstance(feed, FolderFeed):
        return decode(feed.stream(), "payload", fields).select(*fields, *ARRIVAL_ORDER)
    mixed_df = feed.stream(_MESSAGES_OR_SIGHTINGS_SCHEMA).select(
        struct(*fields).alias("typed"), "payload", *ARRIVAL_ORDER
    )
    return decode(mixed_df, "payload", fields).select(
        *[coalesce(f"typed.{name}", name).alias(name) for name in fields],
        *ARRIVAL_ORDER,
    )


def read_sighting_message_stream(spark: SparkSession, source: str) -> DataFrame:
    """Read a sighting feed as raw messages, encoding any typed rows as payloads."""
    feed = open_feed(spark, source)
    if not isinstance(feed, FolderFeed):
        return feed.stream()
    is_typed = greatest(*map(isnotnull, _SIGHTING_FIELDS))
    encoded_payload = when(is_typed, schemas.SIGHTING_RECORD.encode().cast("binary"))
    return feed.stream(_MESSAGES_OR_SIGHTINGS_SCHEMA).select(
        "msg_id", coalesce("payload", encoded_payload).alias("payload"), "received_at"
    )
