"""Profile, clean and replay day files."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from gantryflow.functions.records import RecordLayout, cleaned_file_name
from gantryflow.operators import day_lines
from gantryflow.operators.layouts import parse_header_layout
from gantryflow.operators.numbering import is_first_in_partition
from gantryflow.schemas import DAY_RECORD, RAW_DAY_RECORD
from gantryflow.sources.day_files import read_day_files
from gantryflow.sources.day_tables import overwrite_day_partitions
from gantryflow.sources.feeds import FolderFeed, open_feed
from gantryflow.sources.scratch import materialize


def profile_day_files(
    spark: SparkSession, raw_folder: str, header: str = RAW_DAY_RECORD.header
) -> DataFrame:
    """Profile each raw day file: size, field completeness, plates, time range and invalid lines."""
    validated = day_lines.judge_raw_lines(
        read_day_files(spark, raw_folder), parse_header_layout(header)
    )
    return day_lines.profile_files(validated)


def clean_day_files(
    spark: SparkSession,
    raw_folder: str,
    output: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    header: str = RAW_DAY_RECORD.header,
) -> DataFrame:
    """Merge, filter and sort raw day files into one cleaned file per day."""
    lines = read_day_files(spark, raw_folder, first_day, last_day)
    return write_cleaned(lines, output, parse_header_layout(header))


def write_cleaned(
    lines: DataFrame, output: str, layout: RecordLayout = RAW_DAY_RECORD
) -> DataFrame:
    """Route raw lines to ``<output>/cleaned`` or ``<output>/rejected``; return the cleaned lines.

    Each day is written to a partition ``out_file=dd.MM.yyyy_cleaned.csv`` of time-ordered part
    files, each with a header. A rerun overwrites only the days in its input.
    """
    validated = day_lines.judge_raw_lines(lines, layout)
    rejected_text = when(col("verdict") != day_lines.KEPT, col("line_text"))
    validated = materialize(
        validated.withColumn("line_text", rejected_text), "judged-lines"
    )
    days = validated.select(
        "file_day", cleaned_file_name(col("file_day")).alias("out_file")
    )

    cleaned = day_lines.cleaned_lines(validated)
    header = when(is_first_in_partition() | (col("line_no") == 1), DAY_RECORD.header)
    csv_lines = cleaned.sortWithinPartitions("out_file", "line_no").select(
        "out_file",
        concat_ws("\n", header, day_lines.CLEANED_RECORD.encode()).alias("line"),
    )
    overwrite_day_partitions(
        csv_lines, f"{output}/cleaned", "out_file", days, file_format="text"
    )
    overwrite_day_partitions(
        day_lines.rejected_lines(validated), f"{output}/rejected", "file_day", days
    )
    return cleaned


def replay_day_files(
    spark: SparkSession,
    day_folder: str,
    new_start: dt.datetime,
    output: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Publish cleaned day files as sighting messages, shifted to a new start time."""
    return publish_replay(
        read_day_files(spark, day_folder, first_day, last_day), new_start, output
    )


def publish_replay(lines: DataFrame, new_start: dt.datetime, output: str) -> DataFrame:
    """Publish time-shifted lines to the ``output`` feed as one batch, and return them.

    Messages are numbered and delivered in time order, with ``received_at`` set to the event time.
    """
    shifted = day_lines.shift_lines(lines, new_start)
    feed = open_feed(lines.sparkSession, output)
    batch_id = feed.folder.next_batch() if isinstance(feed, FolderFeed) else 0
    messages = shifted.select(
        "payload", col("replay_at").alias("received_at"), "line_id"
    )
    feed.publish(messages, batch_id, ["received_at", "line_id"])
    return shifted
