"""Count-based pairing: exactly two sightings of a plate at a segment's gates count as a drive.

The rule uses only min, max and count, with no sorting, so it runs unchanged on a stream and
partially aggregates skewed plates before the shuffle. It can misclassify drives:
``audit_pairing_rule`` measures how often, and ``passages`` pairs by read order instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, struct, when

from gantryflow.functions.clock import (
    SLOT_S,
    WINDOW_S,
    add_seconds,
    period_start,
    seconds_between,
    sliding_window,
    utc_day,
    window_bounds,
)
from gantryflow.functions.speed import speed_kmh, whole_speed_kmh
from gantryflow.operators.network import SEGMENT_KEYS, match_segments
from gantryflow.operators.reads import drop_null_rows

PAIR_COLUMNS = (
    "plate",
    *SEGMENT_KEYS,
    "length_km",
    "first_seen",
    "last_seen",
    "sightings",
)
# Overlapping windows report the same drive twice; deduplicate on these columns.
PAIR_DEDUP_KEYS = ("plate", *SEGMENT_KEYS, "first_seen", "last_seen")
# Sort key whose maximum identifies a plate's latest pair.
LATEST_PAIR_ORDER = ("last_seen", "first_seen", *SEGMENT_KEYS, "length_km")


def is_complete() -> Column:
    """Return whether a pair has exactly two sightings."""
    return col("sightings") == 2


def pair_duration_s() -> Column:
    """Return the seconds between a pair's first and last sightings."""
    return seconds_between("first_seen", "last_seen")


def is_timed() -> Column:
    """Return whether a pair is complete and has a positive duration, so its speed is defined."""
    return is_complete() & (pair_duration_s() > 0)


def presence_sign() -> Column:
    """Return -1 for a complete pair, whose vehicle has left the segment, and +1 otherwise."""
    return when(is_complete(), -1).otherwise(1)


def match_valid_sightings(
    sightings: DataFrame, segments: DataFrame, keep_unmatched: bool
) -> DataFrame:
    """Join sightings with a non-null plate and timestamp to each segment they belong to."""
    valid_sightings = drop_null_rows(sightings, "plate", "seen_at").select(
        "plate", "gate", "seen_at"
    )
    return match_segments(valid_sightings, segments, keep_unmatched)


def aggregate_pairs(matched: DataFrame, period: Column) -> DataFrame:
    """Compute first and last timestamps and sighting counts per ``period``, plate and segment."""
    return matched.groupBy(period, "plate", *SEGMENT_KEYS, "length_km").agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.count("*").alias("sightings"),
    )


def windowed_pairs(matched: DataFrame, together: bool = False) -> DataFrame:
    """Aggregate sightings into pairs per sliding window.

    With ``together`` (batch only), rows are pre-aggregated into ten-minute slots and all windows
    of a plate and segment share one partition, so ``deduplicate_pairs`` needs no shuffle.
    """
    if not together:
        return aggregate_pairs(matched, sliding_window("seen_at")).select(
            *window_bounds(), *PAIR_COLUMNS
        )
    slot_start = period_start("first_seen", SLOT_S)
    window_starts = array(
        *(add_seconds(slot_start, -offset_s) for offset_s in range(0, WINDOW_S, SLOT_S))
    )
    return (
        aggregate_pairs(matched, period_start("seen_at", SLOT_S))
        .select(*PAIR_COLUMNS)
        .repartition("plate", *SEGMENT_KEYS)
        .withColumn("window_start", explode(window_starts))
        .groupBy("window_start", "plate", *SEGMENT_KEYS, "length_km")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
        )
        .select(
            "window_start",
            add_seconds("window_start", WINDOW_S).alias("window_end"),
            *PAIR_COLUMNS,
        )
    )


def daily_pairs(matched: DataFrame) -> DataFrame:
    """Aggregate pairs per UTC day. Driving a segment twice in a day gives one pair of 4 sightings."""
    return aggregate_pairs(matched, utc_day("seen_at").alias("seen_day"))


def with_speed(pairs: DataFrame) -> DataFrame:
    """Convert pairs to speed readings with an end time, travel time and rounded speed."""
    return pairs.select(
        "plate",
        col("last_seen").alias("seen_at"),
        *SEGMENT_KEYS,
        pair_duration_s().alias("travel_s"),
        whole_speed_kmh(col("length_km"), pair_duration_s()).alias("speed_kmh"),
        *[name for name in pairs.columns if name not in PAIR_COLUMNS],
    )


def get_latest_speeds(pairs: DataFrame) -> DataFrame:
    """Return the speed of each plate's latest complete pair, by end time."""
    latest_pair = F.max(struct(*LATEST_PAIR_ORDER)).alias("pair")
    return with_speed(
        pairs.filter(is_complete())
        .groupBy("plate")
        .agg(latest_pair)
        .select("plate", "pair.*")
    )


def compute_driving_stats(pairs: DataFrame) -> DataFrame:
    """Compute the pair count, total distance, mean travel time and mean speed per plate."""
    return pairs.groupBy("plate").agg(
        F.count("*").alias("pairs"),
        F.sum("length_km").alias("total_km"),
        avg(pair_duration_s()).alias("mean_travel_s"),
        avg(speed_kmh(col("length_km"), pair_duration_s())).alias("mean_speed_kmh"),
    )


def sum_presence_by_window(pairs: DataFrame) -> DataFrame:
    """Sum ``presence_sign`` per segment in both windows containing each pair's last sighting."""
    return (
        pairs.groupBy(sliding_window("last_seen"), *SEGMENT_KEYS)
        .agg(F.sum(presence_sign()).alias("presence"))
        .select(*window_bounds(), *SEGMENT_KEYS, "presence")
    )


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs reported by multiple windows."""
    return pairs.select(*PAIR_COLUMNS).distinct()


def plate_days(pairs: DataFrame) -> DataFrame:
    """Return the last-started pair and mean speed per day and plate, over complete daily pairs.

    Pairs with zero duration or a null segment have no speed and are excluded from the mean.
    """
    speed = speed_kmh(col("length_km"), pair_duration_s())
    return (
        pairs.filter(is_complete())
        .groupBy("seen_day", "plate")
        .agg(_last_started_pair(), avg(speed).alias("mean_speed_kmh"))
        .select("seen_day", "plate", "pair.*", "mean_speed_kmh")
        .withColumns({"seen_at": col("last_seen"), "speed_kmh": speed})
        .drop("first_seen", "last_seen", "length_km")
    )


def count_plates_by_last_segment(pairs: DataFrame) -> DataFrame:
    """Count plates per sliding window by the segment of their last-started complete pair."""
    window_keys = ("window_start", "window_end")
    return (
        pairs.filter(is_complete())
        .groupBy(*window_keys, "plate")
        .agg(_last_started_pair())
        .groupBy(*window_keys, "pair.entry_gate", "pair.exit_gate")
        .agg(F.count("*").alias("plates"))
    )


def audit_pairing_rule(matched: DataFrame) -> DataFrame:
    """Classify daily groups of sightings and report each kind's count and share per segment.

    Only ``forward`` is a true drive. The rule also accepts ``same_gate``, ``same_time`` and
    ``reversed`` (false positives), and it ignores ``single`` and ``many``.
    """
    count, first_seen = F.count("*"), F.min("seen_at")
    entered_at = F.min(when(col("gate") == col("entry_gate"), col("seen_at")))
    kind = (
        when(count == 1, "single")
        .when(count > 2, "many")
        .when(F.min("gate") == F.max("gate"), "same_gate")
        .when(first_seen == F.max("seen_at"), "same_time")
        .when(first_seen == entered_at, "forward")
        .otherwise("reversed")
    )
    total_groups = F.sum("group_count").over(Window.partitionBy("entry_gate"))
    return (
        matched.groupBy(utc_day("seen_at"), "plate", *SEGMENT_KEYS)
        .agg(kind.alias("kind"), count.alias("sightings"))
        .groupBy(*SEGMENT_KEYS, "kind")
        .agg(F.count("*").alias("group_count"), F.sum("sightings").alias("sightings"))
        .withColumn("group_share", col("group_count") / total_groups)
    )


def _last_started_pair() -> Column:
    return F.max(struct("first_seen", "last_seen", *SEGMENT_KEYS, "length_km")).alias(
        "pair"
    )
