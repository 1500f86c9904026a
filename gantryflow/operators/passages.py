"""Order-based pairing: a drive is a read at a segment's entry followed by a read at its exit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from gantryflow.functions.clock import (
    MINUTE_S,
    SLOT_S,
    add_seconds,
    period_index,
    period_start,
    sliding_window,
    window_bounds,
)
from gantryflow.functions.speed import speed_kmh
from gantryflow.operators.dimensions import broadcast_if_small
from gantryflow.operators.network import SEGMENT_KEYS, segments_by_gate
from gantryflow.operators.reads import (
    deduplicate_reads,
    with_previous_read,
    with_previous_read_within,
    filter_valid_sightings,
)

# A gap of twenty minutes or more between reads means the vehicle stopped or left the road.
MAX_TRAVEL_S = 1199

AUDITED_WINDOWS_MINUTES = (10, 20, 30, 60)


def match_steps_to_segments(steps: DataFrame, segments: DataFrame) -> DataFrame:
    """Join consecutive reads to segments on entry and exit gate, adding travel time and speed."""
    drives = steps.select(
        "plate",
        col("previous_gate").alias("entry_gate"),
        col("gate").alias("exit_gate"),
        col("previous_at").alias("entered_at"),
        col("seen_at").alias("exited_at"),
        col("gap_s").alias("travel_s"),
    )
    return drives.join(broadcast_if_small(segments), list(SEGMENT_KEYS)).select(
        *drives.columns,
        speed_kmh(col("length_km"), col("travel_s")).alias("speed_kmh"),
        "length_km",
    )


def find_short_steps(sightings: DataFrame, min_s: int = 1) -> DataFrame:
    """Return the reads that occur ``min_s`` to 1199 seconds after the plate's previous read."""
    steps = with_previous_read_within(deduplicate_reads(sightings), MAX_TRAVEL_S)
    return steps.filter(col("gap_s").between(min_s, MAX_TRAVEL_S))


def passages(sightings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the drives through a segment that took 1 to 1199 seconds."""
    return match_steps_to_segments(find_short_steps(sightings), segments)


def strict_pairs(sightings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return all drives through a segment, regardless of duration."""
    return match_steps_to_segments(
        with_previous_read(deduplicate_reads(sightings)), segments
    ).drop("length_km")


def compute_occupancy(sightings: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute entries, confirmed exits and their difference per sliding window and segment.

    Every read at the entry gate is an entry; an exit is a read that ends a strict pair.
    """
    arrivals = (
        with_previous_read(deduplicate_reads(sightings))
        .groupBy(
            period_start("seen_at", SLOT_S).alias("slot_start"), "gate", "previous_gate"
        )
        .agg(count("*").alias("reads"))
    )
    is_entry = col("gate") == col("entry_gate")
    is_exit = (col("gate") == col("exit_gate")) & (
        col("previous_gate") == col("entry_gate")
    )
    return (
        arrivals.join(segments_by_gate(segments), "gate")
        .filter(is_entry | is_exit)
        .groupBy(sliding_window("slot_start"), *SEGMENT_KEYS)
        .agg(
            F.sum(when(is_entry, col("reads")).otherwise(0)).alias("entries"),
            F.sum(when(is_exit, col("reads")).otherwise(0)).alias("exits"),
        )
        .select(*window_bounds(), *SEGMENT_KEYS, "entries", "exits")
        .withColumn("presence", col("entries") - col("exits"))
    )


def compute_window_coverage(
    drives: DataFrame, windows_minutes: Sequence[int] = AUDITED_WINDOWS_MINUTES
) -> DataFrame:
    """Compute the share of each segment's ``strict_pairs`` covered by each sliding window length.

    Windows slide by half their length. A drive is covered only if one window contains both reads,
    so a window too short for a long or congested segment misses its slowest vehicles.
    """

    def build_coverage_struct(minutes: int) -> Column:
        slide_s = minutes * MINUTE_S // 2
        slides_crossed = period_index("exited_at", slide_s) - period_index(
            "entered_at", slide_s
        )
        return struct(
            lit(minutes).alias("window_minutes"),
            count("*").alias("drives"),
            count_if(slides_crossed <= 1).alias("caught"),
        )

    return (
        drives.groupBy(*SEGMENT_KEYS)
        .agg(array(*map(build_coverage_struct, windows_minutes)).alias("windows"))
        .select(*SEGMENT_KEYS, inline("windows"))
        .withColumn("caught_share", col("caught") / col("drives"))
    )


def find_in_transit_plates(sightings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return plates last read at a segment's entry within the final twenty minutes of the data."""
    reads = filter_valid_sightings(sightings)
    cutoff = reads.agg(add_seconds(F.max("seen_at"), -MAX_TRAVEL_S)).scalar()
    latest_read = F.max(struct("seen_at", "gate"))
    return (
        reads.filter(col("seen_at") >= cutoff)
        .groupBy("plate")
        .agg(
            latest_read["gate"].alias("entry_gate"),
            latest_read["seen_at"].alias("entered_at"),
        )
        .join(broadcast_if_small(segments), "entry_gate")
        .select("plate", *SEGMENT_KEYS, "entered_at")
    )
