"""Streaming jobs that track individual vehicles.

Results that depend on the order of a plate's reads are emitted only after the watermark has
passed, since until then a late read can still change them.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    exists,
    get,
    inline,
    size,
    sort_array,
    struct,
    when,
    window,
)

from gantryflow.functions.clock import add_seconds, seconds_between
from gantryflow.functions.speed import SPEED_LIMIT_KMH
from gantryflow.operators.dimensions import broadcast_if_small
from gantryflow.operators.network import SEGMENT_KEYS
from gantryflow.operators.passages import MAX_TRAVEL_S, match_steps_to_segments
from gantryflow.operators.reads import READ_KEYS, filter_valid_sightings
from gantryflow.operators.trips import first_last_read_aggs, trip_endpoint_columns
from gantryflow.schemas import SIGHTING_RECORD
from gantryflow.sources.batch_folder import BatchFolder
from gantryflow.streaming.event_time import DEFAULT_LATENESS_S, EndOfFeedSignal
from gantryflow.streaming.inputs import read_sighting_stream
from gantryflow.streaming.job import Stage, StreamJob
from gantryflow.streaming.outputs import (
    make_append_writer,
    build_append_job,
    get_nullable_schema,
    build_upsert_job,
)
from gantryflow.streaming.state import new_greatest, settled_distinct

# The two reads of a passage fall in the same or adjacent intervals of this length.
_HALF_WINDOW_S = MAX_TRAVEL_S + 1


def last_position_job(
    spark: SparkSession, source: str, output: str, progress: str, segments: DataFrame
) -> StreamJob:
    """Upsert each plate's last known gate and the next gate on the road into a table."""
    sightings = filter_valid_sightings(read_sighting_stream(spark, source)).drop(
        "received_at"
    )
    next_gate_lookup = (
        broadcast_if_small(segments).select(*SEGMENT_KEYS).toDF("gate", "next_gate")
    )
    positions = (
        new_greatest(sightings, "plate", ["seen_at", "gate", "msg_id"])
        .join(next_gate_lookup, "gate", "left")
        .select(*SIGHTING_RECORD.fields, "next_gate")
    )
    return build_upsert_job("last-position", positions, ["plate"], output, progress)


def trips_job(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    lateness_s: int = DEFAULT_LATENESS_S,
) -> StreamJob:
    """Append each trip once, when its plate has not been read for twenty minutes."""
    end_signal = EndOfFeedSignal(spark, progress)
    trips = end_signal.limit_lateness(
        _sessionize_trips, _reads(spark, source), "seen_at", lateness_s
    )
    return build_append_job("trips", trips, "append", output, progress, end_signal)


def speeding_alerts_job(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    segments: DataFrame,
    lateness_s: int = DEFAULT_LATENESS_S,
    limit_kmh: float = SPEED_LIMIT_KMH,
) -> StreamJob:
    """Append one alert for each passage with an average speed above the limit."""
    end_signal = EndOfFeedSignal(spark, progress)
    steps = end_signal.limit_lateness(
        _find_consecutive_reads, _reads(spark, source), "seen_at", lateness_s
    )
    alerts = match_steps_to_segments(steps, segments).filter(
        col("speed_kmh") > limit_kmh
    )
    return build_append_job(
        "speeding", alerts.drop("length_km"), "append", output, progress, end_signal
    )


def overdue_vehicles_job(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    segments: DataFrame,
    lateness_s: int = DEFAULT_LATENESS_S,
) -> StreamJob:
    """Append one report for each entry to a segment with no exit within twenty minutes.

    Entries that are not yet due when the feed ends remain pending and are not reported.
    """
    end_signal = EndOfFeedSignal(spark, progress)
    sink = BatchFolder(spark, output)
    find_unmatched = partial(_find_unmatched_entries, segments=segments)
    overdue_df = end_signal.limit_lateness(
        find_unmatched, _reads(spark, source), "seen_at", lateness_s
    )
    append_batch = make_append_writer(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df.filter(end_signal.covers(col("due_at"))), batch_id)

    stage = Stage("overdue", overdue_df, "append", write_batch, progress, end_signal)
    return StreamJob(
        [stage], lambda: sink.read(get_nullable_schema(overdue_df)).drop("batch")
    )


def _reads(spark: SparkSession, source: str) -> DataFrame:
    return filter_valid_sightings(
        read_sighting_stream(spark, source, READ_KEYS)
    ).select(*READ_KEYS)


def _sessionize_trips(reads: DataFrame) -> DataFrame:
    # Spark merges session windows that share a boundary, so set the gap between whole seconds.
    session_window = F.session_window("seen_at", f"{MAX_TRAVEL_S}.5 seconds")
    return (
        settled_distinct(reads)
        .groupBy("plate", session_window)
        .agg(*first_last_read_aggs(), count("*").alias("read_count"))
        .select("plate", *trip_endpoint_columns(), "read_count")
    )


def _collect_reads_by_window(reads: DataFrame, *sort_columns: str) -> DataFrame:
    """Collect each plate's sorted ``reads`` in 40-minute sliding windows centred on ``middle``.

    These sets are the streaming state. Each holds at most one read per gate and second, so its
    size is bounded even for hot keys.
    """
    sliding_window = window(
        "seen_at", f"{2 * _HALF_WINDOW_S} seconds", f"{_HALF_WINDOW_S} seconds"
    )
    return (
        reads.groupBy("plate", sliding_window)
        .agg(sort_array(collect_set(struct(*sort_columns))).alias("reads"))
        .select(
            "plate",
            add_seconds("window.start", _HALF_WINDOW_S).alias("middle"),
            "reads",
        )
    )


def _find_consecutive_reads(reads: DataFrame) -> DataFrame:
    """Return reads that occur 1 to 1199 seconds after the same plate's previous read.

    Windows overlap, so each emits only the steps that end in its second half.
    """
    step_count = size("reads") - 1
    consecutive_pairs = arrays_zip(
        F.slice("reads", 1, step_count).alias("before"),
        F.slice("reads", 2, step_count).alias("after"),
    )
    return (
        _collect_reads_by_window(reads, "seen_at", "gate")
        .select("plate", "middle", inline(consecutive_pairs))
        .filter(col("after.seen_at") >= col("middle"))
        .select(
            "plate",
            "after.*",
            col("before.gate").alias("previous_gate"),
            col("before.seen_at").alias("previous_at"),
            seconds_between("before.seen_at", "after.seen_at").alias("gap_s"),
        )
        .filter(col("gap_s").between(1, MAX_TRAVEL_S))
    )


def _find_unmatched_entries(reads: DataFrame, segments: DataFrame) -> DataFrame:
    """Return entry gate reads with no matching exit gate read 1 to 1199 seconds later.

    Each window handles the entries in its first half. Matching them needs only two candidate exits
    per gate: the last read of the first half and the first read of the second. A join would
    instead compare every entry with every exit, which is expensive for hot keys.
    """

    def is_in_first_half(read: Column) -> Column:
        return read["seen_at"] < col("middle")

    def is_candidate_exit(read: Column, index: Column) -> Column:
        neighbour = get("reads", index + when(is_in_first_half(read), 1).otherwise(-1))
        same_gate_and_half = (neighbour["gate"] == read["gate"]) & (
            is_in_first_half(neighbour) == is_in_first_half(read)
        )
        return ~same_gate_and_half.eqNullSafe(True)

    def is_matching_exit(read: Column) -> Column:
        travel_s = seconds_between("entered_at", read["seen_at"])
        return (read["gate"] == col("exit_gate")) & travel_s.between(1, MAX_TRAVEL_S)

    entries = inline(F.filter("reads", is_in_first_half)).alias(
        "entry_gate", "entered_at"
    )
    return (
        _collect_reads_by_window(reads, "gate", "seen_at")
        .withColumn("exits", F.filter("reads", is_candidate_exit))
        .select("plate", "exits", entries)
        .join(broadcast_if_small(segments), "entry_gate")
        .filter(~exists("exits", is_matching_exit))
        .select(
            "plate",
            *SEGMENT_KEYS,
            "entered_at",
            add_seconds("entered_at", _HALF_WINDOW_S).alias("due_at"),
        )
    )
