"""Streaming ingestion jobs for the sighting feed: decode, validate, deduplicate and archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    isnull,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import StructType

from gantryflow import schemas
from gantryflow.functions.clock import seconds_between, utc_day
from gantryflow.operators.messages import ARRIVAL_ORDER, validate_sightings
from gantryflow.operators.reads import READ_KEYS, filter_valid_sightings, drop_null_rows
from gantryflow.sources.batch_folder import BatchFolder
from gantryflow.sources.day_tables import append_to_day_partitions, read_day_partitions
from gantryflow.sources.feeds import open_feed, require_folder_output
from gantryflow.sources.scratch import cached
from gantryflow.streaming.event_time import DEFAULT_LATENESS_S
from gantryflow.streaming.inputs import (
    read_sighting_message_stream,
    read_sighting_stream,
)
from gantryflow.streaming.job import Stage, StreamJob
from gantryflow.streaming.outputs import build_append_job, get_nullable_schema
from gantryflow.streaming.state import first_copies

ARCHIVE_SCHEMA = (
    f"msg_id bigint, {schemas.SIGHTINGS_SCHEMA}, seen_day date, batch bigint"
)

_FEED_ORDER = ("seen_at", *ARRIVAL_ORDER)


def decode_job(
    spark: SparkSession, source: str, output: str, progress: str
) -> StreamJob:
    """Append every sighting message as a typed row, even if late, duplicated or malformed."""
    fields = schemas.SIGHTING_RECORD.fields
    decoded_df = read_sighting_stream(spark, source).select(
        "msg_id", *fields, "received_at"
    )
    return _build_sighting_feed_job("decode", decoded_df, "append", output, progress)


def screen_job(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    segments: DataFrame,
    rejected: str,
    max_ahead_s: int = DEFAULT_LATENESS_S,
    listed_gates_only: bool = False,
) -> StreamJob:
    """Publish valid sighting messages to a feed and quarantine the rest with a rejection reason.

    Adds ``future`` to the batch quarantine's reasons, for an event time more than ``max_ahead_s``
    after the message's arrival. A single such message would advance the watermarks of downstream
    jobs, causing them to drop subsequent messages as late. Trip and silence detection need gates
    that belong to no segment, so unknown gates are rejected only with ``listed_gates_only``.
    """
    require_folder_output(rejected)
    feed = open_feed(spark, output)
    quarantine = BatchFolder(spark, rejected)
    messages = read_sighting_message_stream(spark, source)
    reason = (
        col("reason") if listed_gates_only else nullif("reason", lit("unknown_gate"))
    )
    future_reason = when(
        seconds_between("received_at", "seen_at") > max_ahead_s, "future"
    )
    validated_df = validate_sightings(messages, segments).select(
        *messages.columns, coalesce(reason, future_reason).alias("reason"), "seen_at"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine.append(drop_null_rows(batch_df, "reason"), batch_id)
            feed.publish(
                batch_df.filter(isnull("reason")).drop("reason"), batch_id, _FEED_ORDER
            )

    stage = Stage("screen", validated_df, "append", write_batch, progress)
    return StreamJob(
        [stage],
        lambda: quarantine.read(get_nullable_schema(validated_df)).drop("batch"),
    )


def dedup_job(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    lateness_s: int | None = DEFAULT_LATENESS_S,
) -> StreamJob:
    """Deduplicate sightings by plate, gate and event time, keeping the first message to arrive."""
    sightings = filter_valid_sightings(read_sighting_stream(spark, source))
    deduplicated_df = first_copies(
        sightings, READ_KEYS, "seen_at", lateness_s, ARRIVAL_ORDER
    )
    output_df = deduplicated_df.select(
        *READ_KEYS, "msg_id", "lane", "country", "received_at"
    )
    return _build_sighting_feed_job("dedup", output_df, "update", output, progress)


def archive_job(
    spark: SparkSession, source: str, output: str, progress: str
) -> StreamJob:
    """Archive each sighting message exactly once, in a table partitioned by day.

    The table is ``<output>/sightings``. Each batch writes to its own folder within a partition,
    so retries are idempotent. Messages without an event time go to ``<output>/untimed``.
    """
    require_folder_output(output)
    table_path = f"{output}/sightings"
    untimed_sink = BatchFolder(spark, f"{output}/untimed")
    messages = read_sighting_message_stream(spark, source)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            dated_df = drop_null_rows(batch_df, "seen_at").withColumn(
                "seen_day", utc_day("seen_at")
            )
            append_to_day_partitions(
                dated_df.drop("payload"), table_path, "seen_day", batch_id
            )
            untimed_sink.append(
                batch_df.filter(isnull("seen_at")).select(messages.columns), batch_id
            )

    decoded_df = schemas.SIGHTING_RECORD.decode(messages, "payload").withColumn(
        "payload", when(isnull("seen_at"), col("payload"))
    )
    stage = Stage("archive", decoded_df, "append", write_batch, progress)
    return StreamJob(
        [stage],
        lambda: read_day_partitions(
            spark, table_path, StructType.fromDDL(ARCHIVE_SCHEMA)
        ),
    )


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Return the row count, distinct plate count and event time range per day and gate."""
    return archive_df.groupBy("seen_day", "gate").agg(
        count("*").alias("stored_rows"),
        countDistinct("plate").alias("plates"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )


def _build_sighting_feed_job(
    name: str, df: DataFrame, output_mode: str, output: str, progress: str
) -> StreamJob:
    """Build a job that appends typed sightings in a format downstream jobs can consume."""
    payload = schemas.SIGHTING_RECORD.encode()
    return build_append_job(
        name, df, output_mode, output, progress, None, _FEED_ORDER, payload
    )
