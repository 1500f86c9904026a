"""Average-speed enforcement with data quality checks.

An average speed depends on the listed segment length, the two gate clocks, and both reads coming
from the same vehicle. Any of the three can be wrong, and each causes a distinct anomaly in the data.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    lit,
    median,
    sequence,
    struct,
    when,
)

from gantryflow.functions.clock import HOUR_S, in_day_range, utc_day
from gantryflow.functions.speed import MAX_PLAUSIBLE_KMH, SPEED_LIMIT_KMH, speed_kmh
from gantryflow.operators.dimensions import broadcast_if_small
from gantryflow.operators.histograms import (
    WEIGHT_COLUMN,
    build_histogram,
    weighted_median,
)
from gantryflow.operators.network import SEGMENT_KEYS
from gantryflow.operators.passages import find_short_steps, match_steps_to_segments
from gantryflow.operators.plates import is_impossible_travel
from gantryflow.sources.scratch import materialize

# Tolerance deducted from a measured speed in the vehicle's favour: 5%, and at least 5 km/h.
TOLERANCE_SHARE = 0.05
MIN_TOLERANCE_KMH = 5.0
# A day's travel times are compared with those of this many days before and after it.
BASELINE_DAYS = 7
# Days of sightings needed on either side of a day to compute its offences. Passages that span
# midnight need the previous day's data, both for the day itself and for its baseline.
EVIDENCE_DAYS = BASELINE_DAYS + 2
# Flag a listed length that differs from the traffic-implied length by more than this fraction.
SUSPECT_LENGTH_SHARE = 0.15

_ENTRY_DAY_KEYS = ["entry_gate", "entry_day"]
_EXIT_DAY_KEYS = ["entry_gate", "exit_day"]


def speeding_offences(
    sightings: DataFrame,
    segments: DataFrame,
    limit_kmh: float = SPEED_LIMIT_KMH,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Return the worst speeding offence per plate and day, excluding unreliable measurements.

    Clock skew can make all vehicles appear faster, so any shortfall of a segment's daily median
    travel time against its baseline is added to each vehicle's time. A passage is an offence if
    ``charged_kmh``, the corrected speed minus the tolerance, exceeds the limit. Implausible speeds
    are excluded, as are plates with impossible travel that day, such as clones and placeholders.
    When evaluating a date range, include ``EVIDENCE_DAYS`` of sightings on either side.
    """
    steps = materialize(find_short_steps(sightings, min_s=0), "steps")
    suspect_plate_days = steps.filter(is_impossible_travel()).select(
        "plate", utc_day("seen_at").alias("exit_day")
    )
    passages = match_steps_to_segments(
        steps.filter(col("gap_s") > 0), segments
    ).withColumns(
        {"entry_day": utc_day("entered_at"), "exit_day": utc_day("exited_at")}
    )
    shortfalls = broadcast_if_small(
        materialize(_compute_baseline_shortfalls(passages), "shortfalls")
    )

    correction_s = greatest("on_entry_s", "on_exit_s", lit(0.0))
    corrected_kmh = speed_kmh(col("length_km"), col("travel_s") + correction_s)
    charged_kmh = corrected_kmh - greatest(
        corrected_kmh * TOLERANCE_SHARE, lit(MIN_TOLERANCE_KMH)
    )
    worst_offence = F.max(
        struct("charged_kmh", "exited_at", "speed_kmh", *SEGMENT_KEYS)
    )
    return (
        passages.filter(in_day_range(col("exit_day"), first_day, last_day))
        .join(shortfalls.toDF(*_ENTRY_DAY_KEYS, "on_entry_s"), _ENTRY_DAY_KEYS, "left")
        .join(shortfalls.toDF(*_EXIT_DAY_KEYS, "on_exit_s"), _EXIT_DAY_KEYS, "left")
        .withColumn("charged_kmh", charged_kmh)
        .filter(
            (col("charged_kmh") > limit_kmh) & (col("speed_kmh") <= MAX_PLAUSIBLE_KMH)
        )
        .groupBy("plate", "exit_day")
        .agg(count("*").alias("offences"), worst_offence.alias("worst"))
        .join(suspect_plate_days.distinct(), ["plate", "exit_day"], "anti")
        .select("*", "worst.*")
        .select(
            "plate",
            "exit_day",
            "offences",
            "speed_kmh",
            "charged_kmh",
            "exited_at",
            *SEGMENT_KEYS
        )
    )


def check_segment_lengths(passages: DataFrame, segments: DataFrame) -> DataFrame:
    """Compare each segment's listed length with the length implied by its traffic, if any.

    The implied length is the segment's median travel time multiplied by the median speed across
    segments. This flags data entry errors in the length, but also segments with a lower speed limit.
    """
    travel_stats = (
        build_histogram(passages, *SEGMENT_KEYS, "travel_s")
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.sum(WEIGHT_COLUMN).alias("passages"),
            weighted_median("travel_s").alias("median_s"),
        )
    )
    medians = (
        segments.join(travel_stats, list(SEGMENT_KEYS), "left")
        .fillna({"passages": 0})
        .withColumn("speed_kmh", speed_kmh(col("length_km"), col("median_s")))
    )
    medians = materialize(medians, "segment-medians")
    network_median_kmh = medians.agg(median("speed_kmh")).scalar()
    implied_km = col("implied_km")
    return medians.withColumn(
        "implied_km", network_median_kmh * col("median_s") / HOUR_S
    ).withColumn(
        "suspect",
        F.abs(col("length_km") - implied_km) > SUSPECT_LENGTH_SHARE * implied_km,
    )


def _compute_baseline_shortfalls(passages: DataFrame) -> DataFrame:
    """Compute how far each segment's daily median travel time falls below its rolling baseline."""
    baseline_dates = sequence(
        date_sub("exit_day", BASELINE_DAYS), date_add("exit_day", BASELINE_DAYS)
    )
    same_day_travel_s = when(col("day") == col("exit_day"), col("travel_s"))
    return (
        build_histogram(passages, *_EXIT_DAY_KEYS, "travel_s")
        .withColumn("day", explode(baseline_dates))
        .groupBy("entry_gate", "day")
        .agg(
            (weighted_median("travel_s") - weighted_median(same_day_travel_s)).alias(
                "shortfall_s"
            )
        )
        .filter(col("shortfall_s") > 0)
    )
