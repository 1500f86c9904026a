"""Message feeds backed by Kafka topics, Parquet folders or the console.

A feed location is ``kafka://<brokers>/<topic>``, ``console``, or a folder path. Feeds are read
as ``msg_id``, ``payload`` and ``received_at``; arrival order is ``received_at``, then
``msg_id``. Published messages are keyed by batch ID.

A batch may span several days, for example when a job processes a backlog. Publish it with event
time first in ``order_by`` so that consumers reading it incrementally see no late data.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, now, shiftleft

from gantryflow import schemas
from gantryflow.functions.clock import SLOT_S, period_index
from gantryflow.sources.batch_folder import BatchFolder
from gantryflow.sources.scratch import cached

CONSOLE = "console"
_KAFKA_PREFIX = "kafka://"

# A Kafka message ID packs the offset into the high bits and the partition into the low bits.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class FolderFeed:
    """A feed stored as Parquet files. Each batch is published exactly once."""

    folder: BatchFolder
    options: dict[str, str] = field(default_factory=dict)

    def stream(self, schema: str = schemas.MESSAGES_SCHEMA) -> DataFrame:
        """Read the files as a stream, using the message schema by default."""
        return self.folder.stream(schema, **self.options)

    def publish(
        self,
        df: DataFrame,
        batch_id: int,
        order_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> None:
        """Publish the ``payload`` column, storing other columns with their original types.

        Existing ``msg_id`` and ``received_at`` columns are preserved. If absent, they default
        to an ID that is unique within the batch and the publish time.
        """
        received_at = col("received_at") if "received_at" in df.columns else now()
        messages = df.withColumns(
            {
                "received_at": received_at,
                "batch_key": lit(str(batch_id)),
                "payload": col("payload").cast("binary"),
            }
        )
        self.folder.append_in_order(messages, batch_id, order_by, rows_per_file)


@dataclass(frozen=True)
class KafkaFeed:
    """A feed backed by a Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    Spark's Kafka sink is not transactional: a partially written batch is resent with the same
    key and the same records.
    """

    spark: SparkSession
    brokers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka source options. New jobs start from the earliest offset by default."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.topic,
            # All messages in a batch share a key, so hashing it would send them to one partition.
            "kafka.partitioner.ignore.keys": "true",
            **self.options,
        }

    def stream(self) -> DataFrame:
        """Read the topic as a message stream."""
        reader = self.spark.readStream.format("kafka").options(**self.reader_options())
        return from_kafka_rows(reader.load())

    def publish(
        self, df: DataFrame, batch_id: int, order_by: Sequence[str] = ()
    ) -> None:
        """Publish ``payload``, one ten-minute event-time slot at a time if ``order_by`` is set."""
        if not order_by:
            self._send(df, batch_id)
            return
        slotted_df = df.withColumn("_slot", period_index(order_by[0], SLOT_S))
        with cached(slotted_df.orderBy(*order_by)) as slotted_df:
            for (slot,) in (
                slotted_df.select("_slot").distinct().orderBy("_slot").collect()
            ):
                self._send(slotted_df.filter(col("_slot").eqNullSafe(slot)), batch_id)

    def _send(self, df: DataFrame, batch_id: int) -> None:
        writer = to_kafka_rows(df, batch_id).write.format("kafka").mode("append")
        writer.options(**self.writer_options()).save()


class ConsoleFeed:
    """A sink that prints the first rows of each batch for manual inspection."""

    def stream(self) -> DataFrame:
        """Raise ``ValueError`` because the console cannot be used as a source."""
        raise ValueError(f"{CONSOLE} can only be an output")

    def publish(
        self, df: DataFrame, batch_id: int, order_by: Sequence[str] = ()
    ) -> None:
        """Print the batch's row count and first rows."""
        with cached(df):
            print(f"Batch {batch_id}: {df.count()} rows")
            (df.orderBy(*order_by) if order_by else df).show(truncate=False)


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema."""
    return df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("msg_id"),
        col("value").alias("payload"),
        col("timestamp").alias("received_at"),
    )


def to_kafka_rows(df: DataFrame, batch_id: int) -> DataFrame:
    """Convert payloads to Kafka sink rows, dropping nulls, which Kafka treats as tombstones."""
    return df.filter(col("payload").isNotNull()).select(
        lit(str(batch_id)).alias("key"), col("payload").cast("binary").alias("value")
    )


def require_folder_output(location: str) -> None:
    """Reject console and Kafka outputs for jobs that maintain tables."""
    if location == CONSOLE or location.startswith(_KAFKA_PREFIX):
        raise ValueError(
            f"this job keeps a table, so its output must be a folder, not {location}"
        )


def open_feed(
    spark: SparkSession, location: str
) -> FolderFeed | KafkaFeed | ConsoleFeed:
    """Return the feed for a location, which may end in Spark options: ``?option=value&...``."""
    if location == CONSOLE:
        return ConsoleFeed()
    address, _, query = location.partition("?")
    options = dict(parse_qsl(query))
    if not address.startswith(_KAFKA_PREFIX):
        return FolderFeed(BatchFolder(spark, address), options)
    brokers, _, topic = address.removeprefix(_KAFKA_PREFIX).partition("/")
    if not brokers or not topic:
        raise ValueError(f"expected {_KAFKA_PREFIX}<brokers>/<topic>, got {address}")
    return KafkaFeed(spark, brokers, topic, options)
