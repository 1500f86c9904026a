"""Append, upsert and publish sinks for single-query streaming jobs."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from gantryflow.sources.batch_folder import BatchFolder
from gantryflow.sources.feeds import FolderFeed, open_feed, require_folder_output
from gantryflow.sources.keyed_table import KeyedTable
from gantryflow.sources.scratch import cached
from gantryflow.streaming.event_time import EndOfFeedSignal
from gantryflow.streaming.job import BatchWriter, Stage, StreamJob
from gantryflow.streaming.state import latest_published


def get_nullable_schema(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string with all columns nullable."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def make_sorted_writer(publish: Callable, order_by: Sequence[str]) -> BatchWriter:
    """Create a writer that publishes sorted batches, cached because sorting reads them twice."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if order_by else nullcontext():
            publish(batch_df, batch_id, order_by)

    return write_batch


def make_append_writer(
    spark: SparkSession,
    output: str,
    order_by: Sequence[str] = (),
    payload: Column | None = None,
) -> BatchWriter:
    """Create a writer that appends typed rows to a folder or publishes ``payload`` to a feed.

    The payload defaults to the row serialized as JSON.
    """
    feed = open_feed(spark, output)
    if isinstance(feed, FolderFeed):
        return (
            make_sorted_writer(feed.folder.append_in_order, order_by)
            if order_by
            else feed.folder.append
        )
    payload_expr = (
        to_json(struct("*"), {"timeZone": "UTC"}) if payload is None else payload
    )
    publish = make_sorted_writer(feed.publish, order_by)
    return lambda df, batch_id: publish(
        df.withColumn("payload", payload_expr), batch_id
    )


def build_append_job(
    name: str,
    df: DataFrame,
    output_mode: str,
    output: str,
    progress: str,
    end_signal: EndOfFeedSignal | None = None,
    order_by: Sequence[str] = (),
    payload: Column | None = None,
) -> StreamJob:
    """Build a job that appends each batch to ``output`` using ``make_append_writer``."""
    spark = df.sparkSession
    stage = Stage(
        name,
        df,
        output_mode,
        make_append_writer(spark, output, order_by, payload),
        progress,
        end_signal,
    )
    folder = BatchFolder(spark, output)
    return StreamJob(
        [stage], lambda: folder.read(get_nullable_schema(df)).drop("batch")
    )


def build_upsert_job(
    name: str, changes: DataFrame, keys: Sequence[str], output: str, progress: str
) -> StreamJob:
    """Build a job that upserts each batch's changed rows into a table with one row per key."""
    require_folder_output(output)
    table = KeyedTable(changes.sparkSession, output, get_nullable_schema(changes), keys)
    return StreamJob(
        [Stage(name, changes, "update", table.upsert, progress)], table.read
    )


def build_publish_job(
    name: str,
    changes: DataFrame,
    payload: Column,
    keys: Sequence[str] | None,
    output: str,
    progress: str,
    order_by: Sequence[str] = (),
) -> StreamJob:
    """Build a job that publishes changed rows to a feed as text records, keyed by batch ID.

    With ``keys``, a record supersedes earlier records with the same key; otherwise each is final.
    """
    spark = changes.sparkSession
    records = changes.withColumn("payload", payload)

    def read_result() -> DataFrame:
        folder = BatchFolder(spark, output)
        if keys is None:
            published_df = folder.read(
                f"{get_nullable_schema(changes)}, payload binary"
            ).drop("batch")
            return published_df.withColumn(
                "payload", published_df["payload"].cast("string")
            )
        return latest_published(folder.read(get_nullable_schema(changes)), keys)

    publish = make_sorted_writer(open_feed(spark, output).publish, order_by)
    return StreamJob([Stage(name, records, "update", publish, progress)], read_result)
