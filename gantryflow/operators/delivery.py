"""Delivery latency of sightings and pairs: arrival time compared with event time."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from gantryflow.functions.clock import (
    MINUTE_S,
    SLOT_S,
    period_index,
    seconds_between,
    utc_day,
)
from gantryflow.operators.histograms import (
    WEIGHT_COLUMN,
    build_histogram,
    weighted_count,
)
from gantryflow.operators.numbering import number_rows
from gantryflow.operators.reads import drop_null_rows
from gantryflow.schemas import PAIR_RECORD
from gantryflow.sources.scratch import materialize

LATE_AFTER_S = 20 * MINUTE_S
AUDITED_LIMITS_MINUTES = (1, 5, 10, 20, 60)

_EVENT_TIME_ORDER = ("seen_at", "received_at", "plate", "gate", "lane", "country")


def number_by_event_time(sightings: DataFrame) -> DataFrame:
    """Add a global ``row_no`` ordered by event time, then arrival time, with nulls last."""
    return number_rows(
        sightings, [asc_nulls_last(name) for name in _EVENT_TIME_ORDER], "row_no"
    )


def build_lag_report(sightings: DataFrame) -> DataFrame:
    """Compute exact delivery lag percentiles and early and late row counts per gate and day."""
    lag = col("lag_s")
    gate_day_window = Window.partitionBy("gate", "seen_day")

    def lag_percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("total") * percent, lag))

    lag_histogram = build_histogram(
        drop_null_rows(sightings, "gate", "seen_at"),
        "gate",
        utc_day("seen_at").alias("seen_day"),
        seconds_between("seen_at", "received_at").alias("lag_s"),
    )
    return (
        lag_histogram.withColumn(
            "so_far", F.sum(WEIGHT_COLUMN).over(gate_day_window.orderBy(lag))
        )
        .withColumn("total", F.sum(WEIGHT_COLUMN).over(gate_day_window))
        .groupBy("gate", "seen_day")
        .agg(
            F.sum(WEIGHT_COLUMN).alias("sightings"),
            lag_percentile(50).alias("p50_lag_s"),
            lag_percentile(99).alias("p99_lag_s"),
            F.max(lag).alias("max_lag_s"),
            weighted_count(lag < 0).alias("early_rows"),
            weighted_count(lag > LATE_AFTER_S).alias("late_rows"),
        )
    )


def audit_batches(messages: DataFrame) -> DataFrame:
    """Report the delivery count, lag and malformed message count for each batch of a pair feed.

    A batch is sent all at once, so each distinct arrival time is a separate delivery. ``lag_s``
    is the time from the latest sighting in the batch to the batch's first arrival.
    """
    decoded = PAIR_RECORD.decode(messages, "payload")
    is_malformed = reduce(or_, map(isnull, PAIR_RECORD.fields))
    return decoded.groupBy("batch_key").agg(
        F.min("received_at").alias("received_at"),
        countDistinct("received_at").alias("deliveries"),
        count("*").alias("messages"),
        count_if(is_malformed).alias("unreadable"),
        seconds_between(F.max("last_seen"), F.min("received_at")).alias("lag_s"),
    )


def count_watermark_drops(
    sightings: DataFrame, limits_minutes: Sequence[int] = AUDITED_LIMITS_MINUTES
) -> DataFrame:
    """Count the sightings per gate that would be dropped under each watermark delay.

    A row is dropped if it is more than the delay behind ``front``, the maximum event time of all
    rows received before it. Rows are pre-aggregated per gate and second, so a bulk delivery with
    a single arrival time is already small when it reaches the join.
    """
    valid_sightings = drop_null_rows(sightings, "gate", "seen_at")
    arrivals = materialize(
        build_histogram(valid_sightings, "gate", "seen_at", "received_at"), "arrivals"
    )
    lateness_s = seconds_between("seen_at", "front")
    late_counts = [
        weighted_count(lateness_s > limit * MINUTE_S) for limit in limits_minutes
    ]
    counts_by_limit = map_from_arrays(lit(list(limits_minutes)), array(*late_counts))
    return (
        arrivals.join(_compute_max_event_times(arrivals), "received_at")
        .groupBy("gate")
        .agg(
            F.sum(WEIGHT_COLUMN).alias("sightings"), counts_by_limit.alias("per_limit")
        )
        .select(
            "gate",
            "sightings",
            explode("per_limit").alias("limit_minutes", "late_rows"),
        )
        .select("gate", "limit_minutes", "sightings", "late_rows")
        .withColumn("late_share", col("late_rows") / col("sightings"))
    )


def _compute_max_event_times(arrivals: DataFrame) -> DataFrame:
    """Compute the maximum event time received before each arrival time.

    The running maximum has two levels: within each ten-minute slot, over at most one row per
    arrival time, and across slots, over one row per slot.
    """

    def preceding_max(window: WindowSpec) -> Column:
        return F.max("latest").over(window.rowsBetween(Window.unboundedPreceding, -1))

    slot = period_index("received_at", SLOT_S).alias("slot")
    max_event_time = F.max("seen_at").alias("latest")
    prior_slot_maxima = (
        arrivals.groupBy(slot)
        .agg(max_event_time)
        .select("slot", preceding_max(Window.orderBy("slot")).alias("carried"))
    )
    within_slot_max = preceding_max(Window.partitionBy("slot").orderBy("received_at"))
    return (
        arrivals.groupBy(slot, "received_at")
        .agg(max_event_time)
        .withColumn("local", within_slot_max)
        .join(prior_slot_maxima, "slot")
        .select("received_at", greatest("local", "carried").alias("front"))
    )
