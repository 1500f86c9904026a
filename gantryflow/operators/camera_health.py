"""Camera health metrics: miss rates and clock drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from gantryflow.functions.clock import seconds_between, utc_day
from gantryflow.operators.histograms import build_histogram, weighted_median
from gantryflow.operators.network import SEGMENT_KEYS, triples
from gantryflow.operators.passages import MAX_TRAVEL_S
from gantryflow.operators.reads import deduplicate_reads, with_previous_read_within
from gantryflow.sources.scratch import materialize

MAX_TWO_SEGMENTS_S = 2 * MAX_TRAVEL_S + 1


def compute_miss_rates(sightings: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute each gate's miss rate among vehicles read at both the previous and the next gate."""

    def build_traversal(gate_column: str, time_column: str, via: Column) -> Column:
        return struct(
            col(gate_column).alias("from_gate"),
            via.alias("via"),
            col("gate").alias("to_gate"),
            seconds_between(time_column, "seen_at").alias("seconds"),
        )

    lag_columns = {"earlier_gate": ("gate", 2), "earlier_at": ("seen_at", 2)}
    traversals = array(
        build_traversal("earlier_gate", "earlier_at", col("previous_gate")),
        build_traversal("previous_gate", "previous_at", lit(None).cast("bigint")),
    )
    traversal_counts = (
        with_previous_read_within(
            deduplicate_reads(sightings), MAX_TWO_SEGMENTS_S, lag_columns
        )
        .select(inline(traversals))
        .filter(col("seconds").between(1, MAX_TWO_SEGMENTS_S))
        .groupBy("from_gate", "via", "to_gate")
        .count()
    )
    detected = F.sum(when(col("via") == col("gate"), col("count")).otherwise(0))
    missed = coalesce(F.sum(when(col("via").isNull(), col("count"))), lit(0))
    return (
        triples(segments)
        .join(traversal_counts, ["from_gate", "to_gate"], "left")
        .groupBy("from_gate", "gate", "to_gate")
        .agg(
            detected.alias("detected"),
            missed.alias("missed"),
            try_divide(missed, detected + missed).alias("miss_rate"),
        )
    )


def estimate_clock_drift(passages: DataFrame) -> DataFrame:
    """Estimate each gate's daily clock drift in seconds; positive means the clock is ahead.

    A clock that is ahead increases the inbound segment's travel time and decreases the outbound
    segment's by the same amount, which distinguishes drift from congestion.
    """
    histogram = build_histogram(
        passages,
        *SEGMENT_KEYS,
        utc_day("entered_at").alias("entry_day"),
        utc_day("exited_at").alias("exit_day"),
        "travel_s",
    )
    grouping_sets = [
        [*SEGMENT_KEYS],
        [*SEGMENT_KEYS, "entry_day"],
        [*SEGMENT_KEYS, "exit_day"],
    ]
    is_overall = coalesce("entry_day", "exit_day").isNull()
    baseline_s = F.max(when(is_overall, col("median_s"))).over(
        Window.partitionBy(*SEGMENT_KEYS)
    )
    shifts = materialize(
        histogram.groupingSets(grouping_sets, *SEGMENT_KEYS, "entry_day", "exit_day")
        .agg(weighted_median("travel_s").alias("median_s"))
        .withColumn("shift_s", col("median_s") - baseline_s),
        "daily-shifts",
    )
    inbound = shifts.select(*SEGMENT_KEYS, "exit_day", "shift_s")
    outbound = shifts.select(*SEGMENT_KEYS, "entry_day", "shift_s")
    return (
        inbound.toDF("from_gate", "gate", "seen_day", "in_shift_s")
        .join(
            outbound.toDF("gate", "to_gate", "seen_day", "out_shift_s"),
            ["gate", "seen_day"],
        )
        .select("from_gate", "gate", "to_gate", "seen_day", "in_shift_s", "out_shift_s")
        .withColumn("drift_s", (col("in_shift_s") - col("out_shift_s")) / 2)
    )
