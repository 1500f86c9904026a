"""Per-plate statistics and anomaly detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from gantryflow.functions.clock import utc_day
from gantryflow.functions.countries import normalize_country_code
from gantryflow.functions.speed import SPEED_LIMIT_KMH
from gantryflow.operators.links import MIN_DRIVE_S
from gantryflow.operators.reads import (
    deduplicate_reads,
    with_previous_read_within,
    drop_null_rows,
)
from gantryflow.schemas import SIGHTING_RECORD


def count_sightings(sightings: DataFrame) -> DataFrame:
    """Count each plate's sightings and the non-null values in each field."""
    return (
        drop_null_rows(sightings, "plate")
        .groupBy("plate")
        .agg(
            count("*").alias("sightings"),
            count("gate").alias("gate_filled"),
            count("lane").alias("lane_filled"),
            count("seen_at").alias("time_filled"),
            count("country").alias("country_filled"),
        )
    )


def get_daily_top_plates(sightings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` plates by sighting count, breaking ties by lowest plate.

    Spark applies the rank limit in every task before the shuffle, so no single task has to rank
    all of a day's plates.
    """
    rank_window = Window.partitionBy("seen_day").orderBy(desc("sightings"), "plate")
    rank_no = row_number().over(rank_window).alias("rank_no")
    return (
        drop_null_rows(sightings, "plate", "seen_at")
        .groupBy(utc_day("seen_at").alias("seen_day"), "plate")
        .agg(count("*").alias("sightings"), countDistinct("gate").alias("gates"))
        .select("seen_day", rank_no, "plate", "sightings", "gates")
        .filter(col("rank_no") <= top_n)
    )


def plate_trace(sightings: DataFrame, plate: int | None = None) -> DataFrame:
    """Return all sightings of ``plate``, defaulting to the most frequent one (lowest on a tie)."""
    top_plate = (
        count_sightings(sightings)
        .orderBy(desc("sightings"), "plate")
        .limit(1)
        .select("plate")
    )
    target_plate = top_plate.scalar() if plate is None else lit(plate)
    return sightings.filter(col("plate") == target_plate).select(
        *SIGHTING_RECORD.fields
    )


def resolve_countries(sightings: DataFrame) -> DataFrame:
    """Return each plate's most frequent normalized country code, breaking ties alphabetically."""
    votes = when(col("code").isNotNull(), col("count")).otherwise(0)
    top_country = F.min(struct((-votes).alias("fewer"), "code"))
    return (
        drop_null_rows(sightings, "plate")
        .groupBy("plate", normalize_country_code("country").alias("code"))
        .count()
        .groupBy("plate")
        .agg(
            top_country["code"].alias("country"),
            F.max(votes).alias("votes"),
            F.sum(votes).alias("total_votes"),
            count("code").alias("codes"),
        )
    )


def is_impossible_travel() -> Column:
    """Return whether the previous read was at another gate too recently to be the same vehicle."""
    return (col("previous_gate") != col("gate")) & (col("gap_s") < MIN_DRIVE_S)


def find_suspected_clones(sightings: DataFrame) -> DataFrame:
    """Return plates that move between gates faster than a single vehicle could."""
    return (
        with_previous_read_within(deduplicate_reads(sightings), MIN_DRIVE_S)
        .withColumn("jump_at", when(is_impossible_travel(), col("seen_at")))
        .groupBy("plate")
        .agg(
            count("*").alias("read_count"),
            count("jump_at").alias("jumps"),
            countDistinct(utc_day("jump_at")).alias("jump_days"),
            F.min(when(is_impossible_travel(), col("gap_s"))).alias("shortest_gap_s"),
            F.min("jump_at").alias("first_jump_at"),
        )
        .filter(col("jumps") > 0)
    )


def find_repeat_speeders(
    passages: DataFrame, limit_kmh: float = SPEED_LIMIT_KMH
) -> DataFrame:
    """Return plates whose average speed over a segment exceeded the limit on at least two days."""
    speeding_at = when(col("speed_kmh") > limit_kmh, col("exited_at"))
    return (
        passages.groupBy("plate")
        .agg(
            count("*").alias("passages"),
            count(speeding_at).alias("speeding_passages"),
            countDistinct(utc_day(speeding_at)).alias("speeding_days"),
            F.max("speed_kmh").alias("top_speed_kmh"),
            F.max(speeding_at).alias("last_speeding_at"),
        )
        .filter(col("speeding_days") >= 2)
    )
