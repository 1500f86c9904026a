"""Approximate distinct vehicle counts using mergeable theta sketches.

A theta sketch keeps the smallest hashes of its plates, so it has a bounded size and depends
only on the set of plates, not on duplicates, order or partitioning.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    least,
    lit,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from gantryflow.functions.clock import utc_day
from gantryflow.operators.reads import drop_null_rows
from gantryflow.sources.scratch import materialize_with_metrics

DAILY_SKETCHES_SCHEMA = "gate bigint, seen_day date, sightings bigint, sketch binary"

# 2**12 hashes per sketch: 32 KB at most, with a standard error of 1.6 percent.
SKETCH_BITS = 12
WEEK_DAYS = 7
GATES_PER_TILE = 32


def build_daily_sketches(sightings: DataFrame) -> DataFrame:
    """Count sightings and build a sketch of their plates per gate and day."""
    return (
        drop_null_rows(sightings, "plate", "gate", "seen_at")
        .groupBy("gate", utc_day("seen_at").alias("seen_day"))
        .agg(count("*").alias("sightings"), _plate_sketch())
    )


def estimate_distinct_plates(
    sketches: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Estimate the distinct plates per gate over an inclusive date range."""
    return (
        sketches.filter(col("seen_day").between(first_day, last_day))
        .groupBy("gate")
        .agg(_estimate_union_size("sketch").alias("plates"))
    )


def estimate_daily_and_weekly_plates(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and trailing seven-day distinct plates per gate and day."""
    is_same_day = col("days_back") == 0
    return (
        sketches.withColumn("days_back", explode(sequence(lit(0), lit(WEEK_DAYS - 1))))
        .groupBy("gate", date_add("seen_day", "days_back").alias("seen_day"))
        .agg(
            F.max(when(is_same_day, col("sightings"))).alias("sightings"),
            F.max(when(is_same_day, theta_sketch_estimate("sketch"))).alias(
                "day_plates"
            ),
            _estimate_union_size("sketch").alias("week_plates"),
        )
        .filter(col("sightings").isNotNull())
    )


def estimate_gate_overlap(
    sightings: DataFrame, gates_per_tile: int = GATES_PER_TILE
) -> DataFrame:
    """Estimate the union and intersection sizes of the plates seen at each pair of gates.

    Sightings are scanned once to build one sketch per gate. Only the sketches are combined, so
    the cost of the pairwise matrix is independent of traffic volume. The matrix is split into
    square tiles, and a sketch is shuffled once per tile in its row or column, not once per cell.
    """
    sketches, metrics = materialize_with_metrics(
        drop_null_rows(sightings, "plate", "gate").groupBy("gate").agg(_plate_sketch()),
        "gate-sketches",
        gates=count("*"),
    )
    num_bands = metrics["gates"] // gates_per_tile + 1
    gate_band = pmod(F.hash("gate"), lit(num_bands))
    all_bands = explode(sequence(lit(0), lit(num_bands - 1)))
    tile_keys = ["band_a", "band_b"]
    left_sketches = sketches.select("*", gate_band, all_bands).toDF(
        "gate_a", "sketch_a", *tile_keys
    )
    right_sketches = sketches.select("*", all_bands, gate_band).toDF(
        "gate_b", "sketch_b", *tile_keys
    )

    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        left_sketches.join(right_sketches.hint("shuffle_hash"), tile_keys)
        .filter(col("gate_a") < col("gate_b"))
        .select(
            "gate_a",
            "gate_b",
            union_size.alias("either_plates"),
            least(intersection_size, union_size).alias("shared_plates"),
        )
    )


def _plate_sketch() -> Column:
    return theta_sketch_agg("plate", SKETCH_BITS).alias("sketch")


def _estimate_union_size(sketch_column: str) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketch_column, SKETCH_BITS))
