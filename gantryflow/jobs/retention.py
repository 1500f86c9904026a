"""Archive sightings with plates for a few days, and roll older data up into hourly counts.

Both tables are partitioned by day and load. Expired partitions are aggregated into matching
partitions of the counts table before they leave the archive, so a run can be interrupted or
retried at any point. The library never deletes data: expired partitions are moved to
``<archive>_expired``, and the owner of the plate data is responsible for purging them.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, countDistinct, least, lit
from pyspark.sql.types import StructType

from gantryflow import schemas
from gantryflow.functions.clock import HOUR_S, period_start, utc_day
from gantryflow.jobs.loads import next_load_ids, filter_received_between
from gantryflow.sources import filesystem
from gantryflow.sources.day_tables import (
    append_batches,
    append_to_day_partitions,
    read_day_partitions,
)

RETENTION_DAYS = 7

_PARTITION_SCHEMA = "day date, batch bigint"
_ARCHIVE_SCHEMA = f"{schemas.SIGHTINGS_SCHEMA}, {_PARTITION_SCHEMA}"
_COUNTS_SCHEMA = (
    f"hour_start timestamp, gate bigint, folded_rows bigint, {_PARTITION_SCHEMA}"
)


def archive_sightings(
    sightings: DataFrame,
    archive: str,
    counts: str,
    keep_days: int = RETENTION_DAYS,
    loads: int = 1,
) -> DataFrame:
    """Archive sightings received since the last run and roll expired days up into hourly counts."""
    spark, archive = sightings.sparkSession, archive.rstrip("/")
    if keep_days < 1:
        raise ValueError("at least one day must be kept")
    # Resume any interrupted load first, using its original bounds.
    started_ids = _list_load_ids(spark, archive, "begun")
    finished_ids = _list_load_ids(spark, archive, "finished")
    watermark_us = max(finished_ids, default=None)
    pending_ids = [
        *started_ids,
        *next_load_ids(sightings, max(started_ids, default=watermark_us), loads),
    ]
    for load_id in pending_ids:
        filesystem.make_folder(spark, f"{archive}/_loads/begun={load_id}")
        load_df = filter_received_between(sightings, watermark_us, load_id).withColumn(
            "day", utc_day(_retention_time())
        )
        append_to_day_partitions(load_df, archive, "day", load_id)
        marker_paths = (
            f"{archive}/_loads/{state}={load_id}" for state in ("begun", "finished")
        )
        filesystem.rename(spark, *marker_paths)
        _roll_up_expired(spark, archive, counts, keep_days, watermark_us := load_id)
    if not pending_ids and watermark_us is not None:
        _roll_up_expired(spark, archive, counts, keep_days, watermark_us)
    return retention_report(spark, archive, counts)


def retention_report(spark: SparkSession, archive: str, counts: str) -> DataFrame:
    """Count retained rows, distinct retained plates and rolled-up rows per hour and gate."""
    retained = (
        read_day_partitions(spark, archive, StructType.fromDDL(_ARCHIVE_SCHEMA))
        .groupBy(_retention_hour(), "gate")
        .agg(count("*").alias("kept_rows"), countDistinct("plate").alias("kept_plates"))
    )
    rolled_up = read_day_partitions(spark, counts, StructType.fromDDL(_COUNTS_SCHEMA))
    metric_columns = ("kept_rows", "kept_plates", "folded_rows")
    return (
        retained.unionByName(rolled_up, allowMissingColumns=True)
        .groupBy("hour_start", "gate")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in metric_columns))
    )


def _roll_up_expired(
    spark: SparkSession, archive: str, counts: str, keep_days: int, watermark_us: int
) -> None:
    watermark_date = dt.date(1970, 1, 1) + dt.timedelta(microseconds=watermark_us)
    cutoff_partition = f"day={watermark_date - dt.timedelta(days=keep_days - 1)}"
    expired_partitions = [
        name
        for name in filesystem.list_names(spark, archive, "day=")
        if name < cutoff_partition
    ]
    if not expired_partitions:
        return
    reader = spark.read.schema(_ARCHIVE_SCHEMA).option("basePath", archive)
    expired = reader.parquet(
        *(f"{archive}/{partition}" for partition in expired_partitions)
    )
    hourly_counts = expired.groupBy(_retention_hour(), "gate", "day", "batch").agg(
        count("*").alias("folded_rows")
    )
    append_batches(hourly_counts, counts, "day")
    for partition in expired_partitions:
        filesystem.rename(
            spark,
            f"{archive}/{partition}",
            f"{archive}_expired/after={watermark_us}/{partition}",
        )


def _list_load_ids(spark: SparkSession, archive: str, state: str) -> list[int]:
    names = filesystem.list_names(spark, f"{archive}/_loads", f"{state}=")
    return sorted(int(name.partition("=")[2]) for name in names)


def _retention_time() -> Column:
    """Return the earlier of event time and arrival time, so clock skew cannot extend retention."""
    return least("seen_at", "received_at")


def _retention_hour() -> Column:
    return period_start(_retention_time(), HOUR_S).alias("hour_start")
