"""Reader for day files: text files named by date, in any number of folders."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    url_decode,
    when,
    xxhash64,
)

from gantryflow.functions.clock import in_day_range
from gantryflow.functions.records import file_day

# A day too large for one task is written as part files in a folder ``out_file=<file name>``.
_PART_FILE_PATTERN = r"/out_file=([^/]+)/part-([0-9]+)[^/]*\z"


def read_day_files(
    spark: SparkSession,
    folder: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Read all files under ``folder`` as ``line_id``, ``file_path`` and ``line_text``.

    Large files are split across tasks, and files outside the date range are never opened.
    ``line_id`` is a unique position that sorts in line order within a file. It is a struct,
    because consecutive numbers would require a second pass over the files.
    """
    file_uri = col("_metadata.file_path")
    file_path = regexp_replace(_decode_uri(file_uri), _PART_FILE_PATTERN, "/$1")
    line_id = struct(
        xxhash64(file_path).alias("file"),
        regexp_extract(file_uri, _PART_FILE_PATTERN, 2).try_cast("int").alias("part"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    return (
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        .filter(in_day_range(file_day(file_path), first_day, last_day))
        .select(
            line_id.alias("line_id"),
            file_path.alias("file_path"),
            col("value").alias("line_text"),
        )
    )


def _decode_uri(uri: Column) -> Column:
    # Escape "+" first: it is literal in a path, but url_decode treats it as a form-encoded space.
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)
