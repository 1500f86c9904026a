"""Traffic metrics per segment. Every function takes passages as input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
)

from gantryflow.functions.clock import (
    DAY_S,
    HOUR_S,
    SLOT_S,
    add_seconds,
    at_second_of_day,
    hour_of_day,
    is_weekend,
    period_start,
    utc_day,
)
from gantryflow.functions.speed import space_mean_speed_kmh
from gantryflow.operators.dimensions import cross_join_periods
from gantryflow.operators.histograms import (
    WEIGHT_COLUMN,
    build_histogram,
    weighted_median,
    weighted_percentile,
    weighted_sum,
)
from gantryflow.operators.network import SEGMENT_KEYS
from gantryflow.operators.runs import group_runs
from gantryflow.sources.scratch import materialize

# Travel times above this multiple of the segment's median count as congestion.
JAM_FACTOR = 1.5
# The relative rank error of approximate percentiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_speed_profile(passages: DataFrame) -> DataFrame:
    """Compute exact speed percentiles per segment and exit hour, for weekdays and weekends."""
    speed_histogram = build_histogram(
        passages,
        *SEGMENT_KEYS,
        is_weekend(utc_day("exited_at")).alias("weekend"),
        hour_of_day("exited_at").alias("hour_of_day"),
        "speed_kmh",
    )
    percentiles = weighted_percentile("speed_kmh", [0.15, 0.5, 0.85])
    return speed_histogram.groupBy(*SEGMENT_KEYS, "weekend", "hour_of_day").agg(
        F.sum(WEIGHT_COLUMN).alias("passages"),
        percentiles[0].alias("p15_kmh"),
        percentiles[1].alias("p50_kmh"),
        percentiles[2].alias("p85_kmh"),
    )


def estimate_travel_quantiles(passages: DataFrame) -> DataFrame:
    """Estimate travel-time percentiles per segment and exit day using mergeable sketches."""
    percentiles = percentile_approx("travel_s", [0.5, 0.85, 0.95], QUANTILE_ACCURACY)
    return passages.groupBy(*SEGMENT_KEYS, utc_day("exited_at").alias("exit_day")).agg(
        count("*").alias("passages"),
        percentiles[0].alias("p50_s"),
        percentiles[1].alias("p85_s"),
        percentiles[2].alias("p95_s"),
    )


def compute_flow_density(passages: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute flow, speed and density for every segment and slot on days with any traffic."""
    slot_stats = materialize(
        passages.groupBy(
            "entry_gate", period_start("exited_at", SLOT_S).alias("slot_start")
        ).agg(count("*").alias("passages"), avg("travel_s").alias("mean_travel_s")),
        "slot-traffic",
    )
    slot_grid = (
        cross_join_periods(
            segments, slot_stats.select(utc_day("slot_start").alias("day")), "day"
        )
        .withColumn("second", explode(sequence(lit(0), lit(DAY_S - 1), lit(SLOT_S))))
        .withColumn("slot_start", at_second_of_day("day", col("second")))
    )
    passage_count = coalesce("passages", lit(0))
    flow = passage_count * (HOUR_S // SLOT_S)
    speed = space_mean_speed_kmh(col("length_km"), col("mean_travel_s"))
    return slot_grid.join(slot_stats, ["entry_gate", "slot_start"], "left").select(
        *SEGMENT_KEYS,
        "slot_start",
        passage_count.alias("passages"),
        flow.alias("flow_per_h"),
        speed.alias("speed_kmh"),
        try_divide(flow, speed).alias("vehicles_per_km"),
    )


def compute_peak_load(passages: DataFrame) -> DataFrame:
    """Compute the peak vehicle count per segment and day, measured at entry times.

    Entries and exits are pre-aggregated per second, so the running sum covers at most 86,400
    rows per window partition. A vehicle still in the segment at midnight carries over to the
    next day.
    """

    def build_event(event_time: Column, delta: int, entries: int) -> Column:
        return struct(
            event_time.alias("at"),
            lit(delta).alias("change"),
            lit(entries).alias("entries"),
        )

    midnight = period_start("exited_at", DAY_S)
    events = array(
        build_event(col("entered_at"), 1, 1),
        build_event(col("exited_at"), -1, 0),
        build_event(when(midnight > col("entered_at"), midnight), 1, 0),
    )
    running_window = Window.partitionBy(*SEGMENT_KEYS, "entry_day").orderBy("at")
    earliest_peak = F.min(struct((-col("inside")).alias("fewer"), "at"))
    return (
        passages.select(*SEGMENT_KEYS, inline(events))
        .filter(col("at").isNotNull())
        .groupBy(*SEGMENT_KEYS, "at")
        .agg(F.sum("change").alias("change"), F.sum("entries").alias("entries"))
        .withColumn("entry_day", utc_day("at"))
        .withColumn("inside", F.sum("change").over(running_window))
        .filter(col("entries") > 0)
        .groupBy(*SEGMENT_KEYS, "entry_day")
        .agg(
            F.sum("entries").alias("passages"),
            F.max("inside").alias("peak_vehicles"),
            earliest_peak["at"].alias("peak_at"),
        )
    )


def find_congestion_episodes(
    passages: DataFrame, jam_factor: float = JAM_FACTOR
) -> DataFrame:
    """Group consecutive congested slots into episodes and compute each episode's total delay.

    A slot is congested if its median travel time exceeds ``jam_factor`` times the segment's median.
    """
    travel_time_histogram = build_histogram(
        passages,
        *SEGMENT_KEYS,
        period_start("exited_at", SLOT_S).alias("slot_start"),
        "travel_s",
    )
    baseline = travel_time_histogram.groupBy(*SEGMENT_KEYS).agg(
        weighted_median("travel_s").alias("usual_s")
    )
    congested_slots = (
        travel_time_histogram.groupBy(*SEGMENT_KEYS, "slot_start")
        .agg(
            weighted_median("travel_s").alias("median_s"),
            F.sum(WEIGHT_COLUMN).alias("slot_passages"),
            weighted_sum("travel_s").alias("total_s"),
        )
        .join(baseline, list(SEGMENT_KEYS))
        .filter(col("median_s") > jam_factor * col("usual_s"))
        .withColumn("slot_end", add_seconds("slot_start", SLOT_S))
    )
    return (
        group_runs(congested_slots, SEGMENT_KEYS, "slot_start", "slot_end", max_gap_s=0)
        .agg(
            F.min("slot_start").alias("started_at"),
            F.max("slot_end").alias("ended_at"),
            F.sum("slot_passages").alias("passages"),
            F.sum(col("total_s") - col("slot_passages") * col("usual_s")).alias(
                "delay_s"
            ),
        )
        .drop("_run")
    )


def hourly_totals(passages: DataFrame) -> DataFrame:
    """Aggregate passage count and total and minimum travel time per segment and exit hour."""
    return passages.groupBy(
        *SEGMENT_KEYS, period_start("exited_at", HOUR_S).alias("hour_start")
    ).agg(
        count("*").alias("passages"),
        F.sum("travel_s").alias("total_travel_s"),
        F.min("travel_s").alias("min_travel_s"),
    )


def compute_daily_totals(passages: DataFrame) -> DataFrame:
    """Aggregate passages, overnight passages, distinct plates and speed per exit day and segment."""
    exit_day = utc_day("exited_at")
    return passages.groupBy(exit_day.alias("exit_day"), *SEGMENT_KEYS).agg(
        count("*").alias("passages"),
        count_if(utc_day("entered_at") < exit_day).alias("overnight_passages"),
        countDistinct("plate").alias("plates"),
        space_mean_speed_kmh(F.max("length_km"), avg("travel_s")).alias("speed_kmh"),
    )
