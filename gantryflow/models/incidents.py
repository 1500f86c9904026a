"""Detect traffic incidents and distinguish them from rush hours and camera faults.

Baseline travel time and flow are computed per segment and hour, separately for weekdays and
weekends. Twenty-minute periods are compared with the baseline, and consecutive periods with the
same classification are merged into events:

incident
    Travel time is far above the hourly baseline, or almost no passages complete within twenty
    minutes although both gates keep reporting reads.
rush_hour
    Travel time is high, but close to the segment's baseline for that hour.
clock_fault
    Travel times have a constant offset all day. The offset is subtracted before incident
    detection.
camera_outage
    One of the segment's gates, identified by ``gate``, reports almost no reads. This is
    indistinguishable from a road closure at that gate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    median,
    percentile,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from gantryflow.functions.clock import (
    DAY_S,
    WINDOW_S,
    add_seconds,
    at_second_of_day,
    hour_of_day,
    is_weekend,
    period_start,
    utc_day,
)
from gantryflow.operators.dimensions import cross_join_periods
from gantryflow.operators.histograms import (
    WEIGHT_COLUMN,
    build_histogram,
    weighted_median,
)
from gantryflow.operators.network import SEGMENT_KEYS
from gantryflow.operators.passages import passages
from gantryflow.operators.reads import drop_null_rows
from gantryflow.operators.runs import group_runs
from gantryflow.sources.scratch import materialize


@dataclass(frozen=True)
class Thresholds:
    """Minimum deviations from the baseline and sample sizes required to report an event."""

    incident_factor: float = 1.7
    rush_factor: float = 1.4
    clock_shift_s: float = 60.0
    collapsed_share: float = 0.1
    # Significance threshold that separates a clock shift from sampling noise in light traffic.
    standard_errors: float = 3.0
    # Minimum periods with traffic needed to estimate a baseline or a daily clock shift.
    min_periods: int = 8
    # Minimum slow passages per event; fewer may just be vehicles making a rest stop.
    min_passages: int = 3
    # Minimum expected vehicle count for a drop in traffic to be significant.
    min_missing: float = 15.0


def detect_incidents(
    sightings: DataFrame, segments: DataFrame, thresholds: Thresholds | None = None
) -> DataFrame:
    """Return each segment's incidents, rush hours, clock faults and camera outages."""
    limits = thresholds or Thresholds()
    periods = _with_baselines(_observed_periods(sightings, segments), limits)
    flagged = periods.select("*", inline(_candidate_findings(limits))).filter("found")
    mean_travel_s = try_divide(F.sum(col("median_s") * col("count")), F.sum("count"))
    return (
        group_runs(
            flagged, [*SEGMENT_KEYS, "kind", "gate"], "start", "reach", max_gap_s=0
        )
        .agg(
            F.min("start").alias("started_at"),
            add_seconds(F.max("start"), WINDOW_S).alias("ended_at"),
            F.sum("count").alias("passages"),
            F.sum("normal_count").alias("normal_passages"),
            mean_travel_s.alias("travel_s"),
            avg("normal_s").alias("normal_travel_s"),
            F.sum("evidence").alias("evidence"),
        )
        .filter(F.round("evidence", 6) >= 1)
        .drop("_run", "evidence")
    )


def _observed_periods(sightings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return passage statistics and gate read counts for every segment and recorded period."""
    exit_period = period_start("exited_at", WINDOW_S).alias("start")
    passage_stats = (
        build_histogram(
            passages(sightings, segments), "entry_gate", exit_period, "travel_s"
        )
        .groupBy("entry_gate", "start")
        .agg(
            F.sum(WEIGHT_COLUMN).alias("count"),
            weighted_median("travel_s").alias("median_s"),
        )
    )
    reads = materialize(
        drop_null_rows(sightings, "gate", "seen_at")
        .groupBy("gate", period_start("seen_at", WINDOW_S).alias("start"))
        .count(),
        "gate-periods",
    )
    return (
        cross_join_periods(segments.select(*SEGMENT_KEYS), reads, "start")
        .join(passage_stats, ["entry_gate", "start"], "left")
        .join(
            reads.toDF("entry_gate", "start", "entry_reads"),
            ["entry_gate", "start"],
            "left",
        )
        .join(
            reads.toDF("exit_gate", "start", "exit_reads"),
            ["exit_gate", "start"],
            "left",
        )
        .fillna(0, ["count", "entry_reads", "exit_reads"])
    )


def _with_clock_shifts(periods: DataFrame, limits: Thresholds) -> DataFrame:
    """Add the segment's median travel time ``usual_s`` and daily clock offset ``shift_s``.

    Heavy lorry traffic shifts only the median. A clock fault also shifts the lower quartile of
    the period medians, by more than the sampling noise expected for that number of periods.
    """
    observed = col("median_s")
    segment_window = Window.partitionBy("entry_gate")
    day_window = Window.partitionBy("entry_gate", utc_day("start"))
    quartiles = percentile(observed, [0.25, 0.5, 0.75])
    overall = col("usual")
    daily = col("today")
    period_count = col("timed_periods")

    shift_s = daily[1] - overall[1]
    q1_shift_s = daily[0] - overall[0]
    noise_margin_s = (
        limits.standard_errors * (overall[2] - overall[0]) / sqrt(period_count)
    )
    is_clock_fault = when(
        period_count >= limits.min_periods,
        least(F.abs(shift_s), signum(shift_s) * q1_shift_s)
        >= greatest(noise_margin_s, lit(limits.clock_shift_s)),
    )
    return (
        periods.withColumn("usual", quartiles.over(segment_window))
        .withColumn("today", quartiles.over(day_window))
        .withColumn("timed_periods", count(observed).over(day_window))
        .select(
            *periods.columns,
            overall[1].alias("usual_s"),
            when(is_clock_fault, shift_s).otherwise(0).alias("shift_s"),
        )
    )


def _with_baselines(periods: DataFrame, limits: Thresholds) -> DataFrame:
    """Add hourly baselines. Travel time uses the median to be robust to occasional incidents."""
    same_hour = Window.partitionBy(
        "entry_gate", is_weekend(utc_day("start")), hour_of_day("start")
    )
    has_enough_periods = count("true_s").over(same_hour) >= limits.min_periods
    hourly_s = when(has_enough_periods, median("true_s").over(same_hour))
    flow_columns = ("count", "entry_reads", "exit_reads")
    return (
        _with_clock_shifts(periods, limits)
        .withColumn("true_s", col("median_s") - col("shift_s"))
        .withColumn("normal_s", greatest(hourly_s, "usual_s"))
        .withColumns(
            {f"normal_{name}": avg(name).over(same_hour) for name in flow_columns}
        )
    )


def _candidate_findings(limits: Thresholds) -> Column:
    """Build a period's candidate findings. A run becomes an event once its evidence sums to 1."""

    def build_finding(
        kind: str,
        condition: Column,
        evidence: Column,
        run_end: Column,
        gate: Column | None = None,
    ) -> Column:
        return struct(
            lit(kind).alias("kind"),
            lit(gate).cast("bigint").alias("gate"),
            condition.alias("found"),
            evidence.cast("double").alias("evidence"),
            run_end.alias("reach"),
        )

    def is_low_flow(column: str) -> Column:
        return col(column) <= limits.collapsed_share * col(f"normal_{column}")

    def build_outage_finding(side: str) -> Column:
        evidence = col(f"normal_{side}_reads") / limits.min_missing
        is_outage = is_low_flow(f"{side}_reads")
        end = add_seconds("start", WINDOW_S)
        return build_finding(
            "camera_outage", is_outage, evidence, end, col(f"{side}_gate")
        )

    corrected_s = col("true_s")
    baseline_s = col("normal_s")
    is_clock_fault = col("shift_s") != 0
    is_abnormally_slow = corrected_s > limits.incident_factor * baseline_s
    is_blocked = (
        is_low_flow("count")
        & (least("normal_count", "entry_reads", "exit_reads") >= limits.min_missing)
        & ~(is_low_flow("entry_reads") | is_low_flow("exit_reads") | is_clock_fault)
    )
    is_congested = least(corrected_s, baseline_s) > limits.rush_factor * col("usual_s")
    delay_evidence = when(is_blocked, 1).otherwise(col("count") / limits.min_passages)
    # Let a slowdown span one period without passages, since light traffic leaves such gaps.
    next_period_end = add_seconds("start", 2 * WINDOW_S)
    end_of_day = at_second_of_day(utc_day("start"), DAY_S - 1)
    return array(
        build_finding(
            "incident", is_abnormally_slow | is_blocked, delay_evidence, next_period_end
        ),
        build_finding(
            "rush_hour",
            is_congested & ~is_abnormally_slow,
            delay_evidence,
            next_period_end,
        ),
        build_finding("clock_fault", is_clock_fault, lit(1), end_of_day),
        build_outage_finding("entry"),
        build_outage_finding("exit"),
    )
