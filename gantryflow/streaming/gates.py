"""Streaming jobs that monitor gates on the live feed.

State size scales with the number of gates rather than traffic volume, so no watermark is needed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lead,
    lit,
    unix_micros,
)

from gantryflow.functions.clock import (
    MINUTE_S,
    SLOT_S,
    period_index,
    period_start,
    seconds_between,
)
from gantryflow.operators.delivery import LATE_AFTER_S
from gantryflow.operators.reads import drop_null_rows
from gantryflow.operators.runs import group_runs
from gantryflow.sources.batch_folder import BatchFolder
from gantryflow.sources.feeds import require_folder_output
from gantryflow.sources.keyed_table import KeyedTable
from gantryflow.streaming.inputs import read_sighting_stream
from gantryflow.streaming.job import Stage, StreamJob
from gantryflow.streaming.outputs import build_upsert_job
from gantryflow.streaming.state import accumulate

SILENCE_THRESHOLD_S = 20 * MINUTE_S
FLOOD_RATIO_THRESHOLD = 0.01

GATE_FLOW_SCHEMA = "slot_start timestamp, gate bigint, lane double, timely_rows bigint, late_rows bigint"
SILENCES_SCHEMA = (
    "gate bigint, silent_since timestamp, resumed_at timestamp, silent_s bigint"
)
_ACTIVITY_SCHEMA = "gate bigint, active_from timestamp, active_until timestamp"


def gate_flow_job(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    late_after_s: int = LATE_AFTER_S,
) -> StreamJob:
    """Count on-time and late sightings per gate, lane and ten-minute slot.

    Counts are stored in ``<output>/counts``. Sightings received more than ``late_after_s``
    seconds after their event time are also written to ``<output>/late``.
    """
    require_folder_output(output)
    counts = KeyedTable(
        spark, f"{output}/counts", GATE_FLOW_SCHEMA, ["slot_start", "gate", "lane"]
    )
    late_folder = BatchFolder(spark, f"{output}/late")
    slot_start = period_start("seen_at", SLOT_S).alias("slot_start")
    is_late = unix_micros("received_at") - unix_micros("seen_at") > late_after_s * 10**6

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_folder.append(batch_df.filter(is_late), batch_id)
        batch_counts = batch_df.groupBy(slot_start, "gate", "lane").agg(
            count_if(~is_late).alias("timely_rows"),
            count_if(is_late).alias("late_rows"),
        )
        accumulate(
            counts,
            batch_counts,
            batch_id,
            "slot_start",
            {"timely_rows": F.sum, "late_rows": F.sum},
        )

    valid_df = drop_null_rows(
        read_sighting_stream(spark, source), "gate", "seen_at"
    ).drop("msg_id")
    return StreamJob(
        [Stage("gate-flow", valid_df, "append", write_batch, progress)], counts.read
    )


def gate_silences_job(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    silence_s: int = SILENCE_THRESHOLD_S,
) -> StreamJob:
    """Maintain a table of silences: gaps of at least ``silence_s`` seconds in a gate's sightings.

    Ongoing silences are included and updated when the gate resumes. Late sightings can shorten,
    split or remove a silence. The state consists of each gate's activity intervals.
    """
    require_folder_output(output)
    activity = BatchFolder(spark, f"{progress}/activity")
    table = KeyedTable(spark, output, SILENCES_SCHEMA, ["gate", "silent_since"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = activity.read_last(_ACTIVITY_SCHEMA, before=batch_id)
        activity.append(
            _merge_activity_intervals(previous_df, batch_df, silence_s), batch_id
        )
        silences = _find_silences(
            activity.read_last(_ACTIVITY_SCHEMA, before=batch_id + 1), silence_s
        )
        table.replace(table.read(before=batch_id), silences, batch_id)

    valid_df = drop_null_rows(
        read_sighting_stream(spark, source), "gate", "seen_at"
    ).select("gate", "seen_at")
    return StreamJob(
        [Stage("gate-silences", valid_df, "append", write_batch, progress)], table.read
    )


def frequent_plates_job(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    share: float = FLOOD_RATIO_THRESHOLD,
) -> StreamJob:
    """Maintain a table of plate codes that account for more than ``share`` of a gate's sightings.

    The state is one fixed-size frequent-items sketch per gate. Its error is below ``share / 4``,
    so codes above ``share`` are always reported and codes below ``share / 2`` never are.
    """
    count_threshold = 0.75 * share * col("gate_sightings")
    top_k = call_function(
        "approx_top_k", "plate", lit(int(2 / share)), lit(int(20 / share))
    )
    summaries = (
        drop_null_rows(read_sighting_stream(spark, source), "plate", "gate")
        .groupBy("gate")
        .agg(top_k.alias("top"), count("*").alias("gate_sightings"))
        .withColumn(
            "top", F.filter("top", lambda item: item["count"] > count_threshold)
        )
    )
    job = build_upsert_job("frequent-plates", summaries, ["gate"], output, progress)
    plate_counts = inline("top").alias("plate", "est_sightings")
    return StreamJob(
        job.stages, lambda: job.result().select("gate", plate_counts, "gate_sightings")
    )


def _merge_activity_intervals(
    previous_df: DataFrame, sightings: DataFrame, silence_s: int
) -> DataFrame:
    # Pre-aggregating is safe: a bucket of silence_s seconds cannot contain a gap that long.
    new_intervals = sightings.groupBy("gate", period_index("seen_at", silence_s)).agg(
        F.min("seen_at").alias("active_from"), F.max("seen_at").alias("active_until")
    )
    intervals = previous_df.unionByName(new_intervals.select(previous_df.columns))
    return (
        group_runs(intervals, ["gate"], "active_from", "active_until", silence_s - 1)
        .agg(
            F.min("active_from").alias("active_from"),
            F.max("active_until").alias("active_until"),
        )
        .select(previous_df.columns)
    )


def _find_silences(activity: DataFrame, silence_s: int) -> DataFrame:
    resumed_at = lead("active_from").over(
        Window.partitionBy("gate").orderBy("active_from")
    )
    max_event_time = activity.agg(F.max("active_until")).scalar()
    return (
        activity.select("gate", "active_until", resumed_at)
        .toDF("gate", "silent_since", "resumed_at")
        .withColumn(
            "silent_s",
            seconds_between("silent_since", coalesce("resumed_at", max_event_time)),
        )
        .filter(col("silent_s") >= silence_s)
    )
