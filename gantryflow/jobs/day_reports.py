"""Daily reports on cleaned day files: last speed, mean speed and plates per segment."""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from gantryflow.functions.records import file_day
from gantryflow.operators import pairs
from gantryflow.operators.day_lines import day_sightings
from gantryflow.operators.network import SEGMENT_KEYS
from gantryflow.sources.day_files import read_day_files
from gantryflow.sources.day_tables import overwrite_days_and_read
from gantryflow.sources.scratch import materialize
from gantryflow.sources.sizing import limit_task_size


def last_speed(plate_days: DataFrame) -> DataFrame:
    """Return each plate's speed on its last paired segment of the day."""
    return plate_days.select("file_day", "plate", "seen_at", *SEGMENT_KEYS, "speed_kmh")


def mean_speed(plate_days: DataFrame) -> DataFrame:
    """Return each plate's daily mean speed over paired segments, with its last paired segment."""
    return plate_days.select("file_day", "plate", *SEGMENT_KEYS, "mean_speed_kmh")


def segment_plates(plate_days: DataFrame) -> DataFrame:
    """Count plates by day and last paired segment."""
    return plate_days.groupBy("file_day", *SEGMENT_KEYS).agg(count("*").alias("plates"))


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "last_speed": last_speed,
    "mean_speed": mean_speed,
    "segment_plates": segment_plates,
}


def report_day_files(
    spark: SparkSession,
    day_folder: str,
    segments: DataFrame,
    output: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> dict[str, DataFrame]:
    """Write the last-speed, mean-speed and plates-per-segment reports for cleaned day files."""
    return write_reports(
        read_day_files(spark, day_folder, first_day, last_day), segments, output
    )


def write_reports(
    lines: DataFrame,
    segments: DataFrame,
    output: str,
    names: Sequence[str] = tuple(REPORTS),
) -> dict[str, DataFrame]:
    """Write each report to ``<output>/<name>``, partitioned by day, and read it back.

    All reports share one pairing step. A rerun overwrites the days in its input.
    """
    matched = pairs.match_valid_sightings(
        day_sightings(lines), segments, keep_unmatched=True
    )
    plate_days = pairs.plate_days(pairs.daily_pairs(matched)).withColumnRenamed(
        "seen_day", "file_day"
    )
    days = lines.select(file_day("file_path").alias("file_day"))
    with limit_task_size(lines):
        if len(names) > 1:
            plate_days = materialize(plate_days, "plate-days")
        return {
            name: overwrite_days_and_read(
                REPORTS[name](plate_days), f"{output}/{name}", "file_day", days
            )
            for name in names
        }
