"""Trip sessionization and origin-destination analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, struct, when

from gantryflow.functions.clock import (
    is_weekend,
    period_index,
    seconds_between,
    utc_day,
)
from gantryflow.operators.links import LINK_KEYS, link_statistics
from gantryflow.operators.passages import MAX_TRAVEL_S
from gantryflow.operators.reads import filter_valid_sightings
from gantryflow.operators.runs import group_runs

ORIGIN_DESTINATION_KEYS = ("origin_gate", "destination_gate")
MIN_COMMUTE_DAYS = 4


def first_last_read_aggs() -> list[Column]:
    """Return aggregate expressions for the ``first`` and ``last`` read of a group."""
    read = struct("seen_at", "gate")
    return [F.min(read).alias("first"), F.max(read).alias("last")]


def trip_endpoint_columns() -> list[Column]:
    """Flatten the ``first_last_read_aggs`` structs into a trip's start and end times and gates."""
    return [
        col("first.seen_at").alias("started_at"),
        col("last.seen_at").alias("ended_at"),
        col("first.gate").alias("origin_gate"),
        col("last.gate").alias("destination_gate"),
    ]


def trips(sightings: DataFrame) -> DataFrame:
    """Sessionize each plate's reads into trips, splitting on gaps of 20 minutes or more.

    Reads in the same 20-minute slot always belong to one trip, so they are pre-aggregated to one
    row per plate and slot. This caps each plate at 72 rows a day, regardless of data skew.
    """
    plate_slots = (
        filter_valid_sightings(sightings)
        .groupBy("plate", period_index("seen_at", MAX_TRAVEL_S + 1))
        .agg(*first_last_read_aggs())
    )
    return (
        group_runs(
            plate_slots, ["plate"], "first.seen_at", "last.seen_at", MAX_TRAVEL_S
        )
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("plate", *trip_endpoint_columns())
    )


def origin_destination_matrix(all_trips: DataFrame) -> DataFrame:
    """Aggregate counts and median duration by origin and destination, excluding single-read trips."""
    duration_s = seconds_between("started_at", "ended_at")
    movements = (
        all_trips.filter(
            (duration_s > 0) | (col("origin_gate") != col("destination_gate"))
        )
        .select("plate", *ORIGIN_DESTINATION_KEYS, duration_s)
        .toDF("plate", *LINK_KEYS, "seconds")
    )
    origin_share = col("moves") / F.sum("moves").over(Window.partitionBy("from_gate"))
    return (
        link_statistics(movements)
        .select(*LINK_KEYS, "moves", "plates", "median_s", origin_share)
        .toDF(
            *ORIGIN_DESTINATION_KEYS,
            "trips",
            "plates",
            "median_duration_s",
            "origin_share"
        )
    )


def find_commuter_routes(
    all_trips: DataFrame, min_days: int = MIN_COMMUTE_DAYS
) -> DataFrame:
    """Count weekday trips per route between distinct gates, with the share made by commuters.

    A commuter is a plate that travels the route on at least ``min_days`` distinct days.
    """
    start_day = utc_day("started_at")
    is_commuter = col("days") >= min_days
    commuter_trips = F.sum(when(is_commuter, col("plate_trips")).otherwise(0))
    return (
        all_trips.filter(
            ~is_weekend(start_day) & (col("origin_gate") != col("destination_gate"))
        )
        .groupBy("plate", *ORIGIN_DESTINATION_KEYS)
        .agg(count("*").alias("plate_trips"), countDistinct(start_day).alias("days"))
        .groupBy(*ORIGIN_DESTINATION_KEYS)
        .agg(
            F.sum("plate_trips").alias("trips"),
            count("*").alias("plates"),
            count_if(is_commuter).alias("commuters"),
            (commuter_trips / F.sum("plate_trips")).alias("commuter_share"),
        )
    )
