"""Tables derived from whole days of sightings.

Sightings, pairs and sketches are partitioned by day, and a rerun overwrites the days in its input.
Outputs that cover the entire input are stored as numbered snapshots instead.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gantryflow.functions.clock import utc_day
from gantryflow.operators import gates, network, pairs, sketches
from gantryflow.sources.batch_folder import BatchFolder
from gantryflow.sources.day_tables import overwrite_days_and_read
from gantryflow.sources.sizing import limit_task_size
from gantryflow.sources.tables import read_path


def store_sightings(sightings: DataFrame, table: str) -> DataFrame:
    """Compact sightings, such as the archive's small batches, into large day-partitioned files."""
    return _write_daily_table(
        sightings.withColumn("seen_day", utc_day("seen_at")), sightings, table
    )


def store_daily_pairs(
    sightings: DataFrame, segments: DataFrame, table: str
) -> DataFrame:
    """Store each day's first and last sighting per plate and segment."""
    matched = pairs.match_valid_sightings(sightings, segments, keep_unmatched=True)
    with limit_task_size(sightings):
        return _write_daily_table(pairs.daily_pairs(matched), sightings, table)


def store_plate_sketches(sightings: DataFrame, table: str) -> DataFrame:
    """Store one sketch per gate and day for estimating distinct plates over any date range."""
    return _write_daily_table(
        sketches.build_daily_sketches(sightings), sightings, table
    )


def count_plates(
    spark: SparkSession, table: str, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Estimate each gate's distinct plate count over a date range from stored sketches."""
    daily_sketches = read_path(spark, table, sketches.DAILY_SKETCHES_SCHEMA)
    return sketches.estimate_distinct_plates(daily_sketches, first_day, last_day)


def store_unmatched(
    sightings: DataFrame, segments: DataFrame, output: str
) -> DataFrame:
    """Store sightings whose gate matches no segment and return their traffic share per gate."""
    unmatched = network.find_unmatched_sightings(sightings, segments)
    stored = BatchFolder(sightings.sparkSession, output).save(unmatched)
    return gates.compute_traffic_shares(stored, sightings)


def store_dashboard_totals(sightings: DataFrame, output: str) -> DataFrame:
    """Store totals by day, gate and country, with all subtotals, as a new snapshot."""
    with limit_task_size(sightings):
        return BatchFolder(sightings.sparkSession, output).save(
            gates.build_traffic_cube(sightings)
        )


def _write_daily_table(df: DataFrame, sightings: DataFrame, table: str) -> DataFrame:
    days = sightings.select(utc_day("seen_at").alias("seen_day"))
    return overwrite_days_and_read(df, table, "seen_day", days)
