"""Replay a recorded feed through a streaming job, for backfills or pre-deployment testing."""

import datetime as dt
import inspect
import warnings
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds, when

from gantryflow.functions.clock import DAY_S, period_index, seconds_between
from gantryflow.schemas import PAIR_RECORD, SIGHTING_RECORD
from gantryflow.sources import filesystem
from gantryflow.sources.scratch import observe_metrics, create_scratch_folder
from gantryflow.streaming.event_time import compute_lossless_lateness_s
from gantryflow.streaming.job import StreamJob

SLICE_S = 10 * DAY_S

_SLICE_PREFIX = "slice="
_FILES_PER_CORE = 2


@dataclass(frozen=True)
class Recording:
    """A stored feed and an expression for each row's event time, which may be null."""

    rows: DataFrame
    event_at: Column

    @classmethod
    def of_sightings(cls, sightings: DataFrame) -> "Recording":
        """Create a recording from typed sightings."""
        has_plate_and_gate = col("plate").isNotNull() & col("gate").isNotNull()
        return cls(sightings, when(has_plate_and_gate, col("seen_at")))

    @classmethod
    def of_sighting_messages(cls, messages: DataFrame) -> "Recording":
        """Create a recording from raw sighting messages."""
        return cls(messages, SIGHTING_RECORD.field("payload", "seen_at"))

    @classmethod
    def of_pair_messages(cls, messages: DataFrame) -> "Recording":
        """Create a recording from raw pair messages."""
        return cls(
            messages.drop("batch_key"), PAIR_RECORD.field("payload", "last_seen")
        )


class _EventTimeStats(NamedTuple):
    """A recording's event time range and an upper bound on how far events are out of order."""

    first_event_s: int
    last_event_s: int
    disorder_s: int


def replay(
    recording: Recording,
    build_job: Callable[..., StreamJob],
    output: str,
    slice_s: int = SLICE_S,
    **job_kwargs,
) -> DataFrame:
    """Replay a recording through a job in arrival order, close the job and return its result.

    Each ``slice_s`` seconds of arrivals form one micro-batch, after which the job stops and
    resumes from its checkpoint. State is evicted between batches, so use short slices for
    high-volume feeds. If the job accepts ``lateness_s`` and ``job_kwargs`` omits it, it is set
    high enough that no rows are dropped.
    """
    spark = recording.rows.sparkSession
    allow_late_drops = "lateness_s" in job_kwargs
    with create_scratch_folder(spark, "replay") as scratch_dir:
        slice_names, stats = _write_slices(recording, f"{scratch_dir}/slices", slice_s)
        if (
            not allow_late_drops
            and "lateness_s" in inspect.signature(build_job).parameters
        ):
            job_kwargs["lateness_s"] = _compute_replay_lateness_s(stats, slice_s)
        job = build_job(
            spark,
            f"{scratch_dir}/feed",
            output,
            f"{scratch_dir}/progress",
            **job_kwargs,
        )
        dropped_count = _replay_slices(spark, job, scratch_dir, slice_names, stats)
    if dropped_count and not allow_late_drops:
        raise RuntimeError(
            f"{dropped_count} rows were dropped as late, so the result is not whole"
        )
    return job.result()


def _compute_replay_lateness_s(stats: _EventTimeStats, slice_s: int) -> int:
    lateness_s = compute_lossless_lateness_s(stats.disorder_s, stats.first_event_s)
    if any(stats) and lateness_s > max(slice_s, SLICE_S):
        warnings.warn(
            f"losing nothing takes a lateness limit of {lateness_s // DAY_S} days, which hardly "
            "bounds the state; screen the recording for wrong clocks, or give lateness_s",
            stacklevel=3,
        )
    return lateness_s


def _replay_slices(
    spark: SparkSession,
    job: StreamJob,
    scratch_dir: str,
    slice_names: list[str],
    stats: _EventTimeStats,
) -> int:
    """Move each slice into the feed and process it; return the number of late rows dropped."""
    ended_at = dt.datetime.fromtimestamp(stats.last_event_s, dt.UTC)
    dropped_count = 0
    for name in slice_names:
        filesystem.rename(
            spark, f"{scratch_dir}/slices/{name}", f"{scratch_dir}/feed/{name}"
        )
        dropped_count += (
            job.close(ended_at) if name == slice_names[-1] else job.drain(release=False)
        )
    return dropped_count


def _write_slices(
    recording: Recording, slices_dir: str, slice_s: int
) -> tuple[list[str], _EventTimeStats]:
    """Write rows partitioned by slice; return the sorted partition names and event time stats."""
    df = recording.rows
    spark = recording.rows.sparkSession
    # A row's event time trails an earlier arrival's by at most the difference in delivery lag.
    lag_s = seconds_between("event_at", "received_at")
    observed_df, observation = observe_metrics(
        df.withColumn("event_at", recording.event_at),
        first_event_s=unix_seconds(F.min("event_at")),
        last_event_s=unix_seconds(F.max("event_at")),
        disorder_s=F.max(lag_s) - F.min(lag_s),
    )
    target_file_count = _FILES_PER_CORE * spark.sparkContext.defaultParallelism
    (
        observed_df.withColumn("slice", period_index("received_at", slice_s))
        .drop("event_at")
        .write.partitionBy("slice")
        .option("maxRecordsPerFile", df.count() // target_file_count + 1)
        .parquet(slices_dir)
    )
    slice_names = filesystem.list_names(spark, slices_dir, _SLICE_PREFIX)
    slice_names.sort(key=lambda name: int(name.removeprefix(_SLICE_PREFIX)))
    return slice_names, _EventTimeStats(
        **{name: value or 0 for name, value in observation.get.items()}
    )
