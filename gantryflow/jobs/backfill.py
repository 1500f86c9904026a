"""Backfill the passage history from raw day files."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gantryflow.functions.clock import in_day_range, utc_day
from gantryflow.functions.records import file_day
from gantryflow.operators.day_lines import judge_raw_lines, kept_lines
from gantryflow.operators.passages import passages
from gantryflow.operators.traffic import compute_daily_totals
from gantryflow.sources.day_files import read_day_files
from gantryflow.sources.day_tables import overwrite_days_and_read


def backfill_passages(
    spark: SparkSession,
    raw_folder: str,
    segments: DataFrame,
    table: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Backfill the passage table for a date range and return that range's daily totals."""
    # Look back one day: a passage ending just after midnight starts in the previous day's files.
    previous_day = first_day and first_day - dt.timedelta(days=1)
    lines = read_day_files(spark, raw_folder, previous_day, last_day)
    return compute_daily_totals(
        store_passages(lines, segments, table, first_day, last_day)
    )


def store_passages(
    lines: DataFrame,
    segments: DataFrame,
    table: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Overwrite the ``exit_day`` partitions in the date range and read them back.

    Reads are paired across file, folder and day boundaries.
    """
    in_range = in_day_range(col("exit_day"), first_day, last_day)
    passages_df = passages(kept_lines(judge_raw_lines(lines)), segments)
    passages_in_range = passages_df.withColumn("exit_day", utc_day("exited_at")).filter(
        in_range
    )
    days = lines.select(file_day("file_path").alias("exit_day")).filter(in_range)
    return overwrite_days_and_read(passages_in_range, table, "exit_day", days).filter(
        in_range
    )
