"""Start, drain and close streaming jobs.

A job is one Structured Streaming query, or a chain of queries connected by durable feeds. Each
query checkpoints its offsets and state under a progress location, so a job recreated with the
same locations resumes where it stopped. Writes are idempotent by batch ID, which turns Spark's
at-least-once ``foreachBatch`` into exactly-once results.
"""

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gantryflow.session import changed_settings, is_local_mode
from gantryflow.sources import filesystem
from gantryflow.sources.feeds import FolderFeed, open_feed
from gantryflow.streaming.event_time import EndOfFeedSignal

BatchWriter = Callable[[DataFrame, int], None]

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
# By default, Spark filters late rows using the previous batch's watermark, which is only needed
# for stages with multiple stateful operators.
EAGER_WATERMARK_CONF = {
    f"{_STREAMING_CONF_PREFIX}.statefulOperator.allowMultiple": "false"
}

MIN_CLUSTER_PARTITIONS = 200

# Applied unless already set on the session.
STREAM_DEFAULTS = {
    # State holds at least one row per plate, far too much for the executor heaps.
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Reduce skew by merging a hot plate's reads into sessions before they are shuffled to one task.
    f"{_STREAMING_CONF_PREFIX}.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Hadoop already checksums local files, and its default rename implementation spawns several
# processes per file, which takes longer than processing a small batch.
LOCAL_CHECKPOINT_DEFAULTS = {
    f"{_STREAMING_CONF_PREFIX}.checkpoint.fileChecksum.enabled": "false",
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Stage:
    """A streaming query definition. ``end`` is set if its output waits for the watermark."""

    name: str
    rows: DataFrame
    output_mode: str
    write_batch: BatchWriter
    progress: str
    end: EndOfFeedSignal | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, interval_s: int = 0) -> StreamingQuery:
        """Start the query in the background, triggering a batch every ``interval_s`` seconds."""
        return self._start({}, processingTime=f"{interval_s} seconds")

    def drain(self, release: bool = True) -> int:
        """Process all available input, stop, and return the number of late rows dropped.

        Windows closed by this input are emitted in the next batch: an extra no-data batch if
        ``release`` is true, otherwise the first batch of the next run.
        """
        run_no_data_batch = str(release and self.end is not None).lower()
        # The count needs every batch's progress update, but Spark retains only 100 by default.
        retention_conf = {
            f"{_STREAMING_CONF_PREFIX}.numRecentProgressUpdates": str(2**31 - 1)
        }
        with changed_settings(self.rows.sparkSession, retention_conf):
            query = self._start(
                {
                    f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": run_no_data_batch
                },
                availableNow=True,
            )
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return sum(
            operator.numRowsDroppedByWatermark
            for progress in query.recentProgress
            for operator in progress.stateOperators
        )

    def _start(self, settings: Mapping[str, str], **trigger) -> StreamingQuery:
        spark = self.rows.sparkSession
        writer = (
            self.rows.writeStream.queryName(f"{self.name}-{uuid.uuid4().hex[:8]}")
            .outputMode(self.output_mode)
            .foreachBatch(self._write)
            .option("checkpointLocation", f"{self.progress}/checkpoint")
            .trigger(**trigger)
        )
        # A query copies the session's settings when it starts.
        defaults = _get_missing_defaults(spark, self.progress)
        with changed_settings(spark, {**defaults, **self.settings, **settings}):
            return writer.start()

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch, tracking its status with a marker in case Spark replays it."""
        spark = batch_df.sparkSession
        previous_marker, begun_marker, finished_marker = (
            f"{self.progress}/mark/{name}"
            for name in (
                f"finished-{batch_id - 1}",
                f"begun-{batch_id}",
                f"finished-{batch_id}",
            )
        )
        if filesystem.exists(spark, previous_marker):
            filesystem.rename(spark, previous_marker, begun_marker)
        elif filesystem.exists(spark, begun_marker) or filesystem.exists(
            spark, finished_marker
        ):
            # Sinks skip batches already written, so force evaluation to commit the batch's state.
            batch_df.write.format("noop").mode("append").save()
        else:
            filesystem.make_folder(spark, begun_marker)
        if filesystem.exists(spark, begun_marker):
            self.write_batch(batch_df, batch_id)
            filesystem.rename(spark, begun_marker, finished_marker)


@dataclass(frozen=True)
class StreamJob:
    """A pipeline of stages, each consuming the previous stage's output.

    ``result`` reads the current output folder or table; it does not support Kafka or the console.
    """

    stages: Sequence[Stage]
    result: Callable[[], DataFrame]

    def start(self, interval_s: int = 0) -> list[StreamingQuery]:
        """Run all stages concurrently in the background."""
        return [stage.start(interval_s) for stage in self.stages]

    def drain(self, release: bool = True) -> int:
        """Drain each stage in order and return the total number of late rows dropped."""
        return sum(stage.drain(release) for stage in self.stages)

    def close(self, ended_at: dt.datetime) -> int:
        """Mark the feed as ended at ``ended_at`` and run a final drain to flush open windows."""
        for stage in self.stages:
            if stage.end is not None:
                stage.end.declare(ended_at)
        return self.drain()


def validate_job_locations(spark: SparkSession, output: str, progress: str) -> None:
    """Raise ``FileExistsError`` if a new job would write to a non-empty output folder.

    Its batch IDs would restart at zero, and the sink would skip those batches as duplicates.
    """
    is_folder = isinstance(open_feed(spark, output), FolderFeed)
    is_new = not filesystem.list_names(spark, progress)
    if is_folder and is_new and filesystem.list_names(spark, output):
        raise FileExistsError(
            f"{output} is not empty, and {progress} holds no job to resume"
        )


def _get_missing_defaults(spark: SparkSession, progress: str) -> dict[str, str]:
    defaults = dict(STREAM_DEFAULTS)
    if filesystem.is_local(spark, progress):
        defaults.update(LOCAL_CHECKPOINT_DEFAULTS)
    # A query's partition count is fixed on its first run, so leave room for a cluster to scale.
    # Local mode gains nothing from more state stores than cores.
    min_partitions = 1 if is_local_mode(spark) else MIN_CLUSTER_PARTITIONS
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    defaults["spark.sql.shuffle.partitions"] = str(num_partitions)
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
