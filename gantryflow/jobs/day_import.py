"""Load day files of any layout into one typed table of sightings."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from gantryflow.functions.clock import utc_day
from gantryflow.operators.dimensions import broadcast_if_small
from gantryflow.operators.layouts import FILE_KEYS, decode_by_layout, infer_file_layouts
from gantryflow.operators.reads import drop_null_rows
from gantryflow.schemas import SIGHTING_RECORD
from gantryflow.sources.batch_folder import BatchFolder
from gantryflow.sources.day_files import read_day_files
from gantryflow.sources.day_tables import read_day_partitions, overwrite_days_and_read
from gantryflow.sources.scratch import ScratchWorkspace


class ImportResult(NamedTuple):
    """Both stored tables, plus the files in this run whose header lacks plate, gate or time."""

    sightings: DataFrame
    untimed: DataFrame
    unusable_files: DataFrame


def import_day_files(
    spark: SparkSession, folders: Sequence[str], output: str
) -> ImportResult:
    """Load day files that differ in header, column order, separator and timestamp format."""
    source_dfs = [
        read_day_files(spark, path).withColumn("source", lit(path)) for path in folders
    ]
    return import_lines(reduce(DataFrame.unionByName, source_dfs), output)


def import_lines(lines: DataFrame, output: str) -> ImportResult:
    """Load lines, which must have a ``source`` column, into the table ``<output>/sightings``.

    The table is partitioned by ``seen_at`` date. Lines with no timestamp go to
    ``<output>/untimed``. Reimporting a file replaces its rows; other files' rows are preserved.
    """
    spark = lines.sparkSession
    with ScratchWorkspace(spark) as workspace:
        layouts = workspace.store(infer_file_layouts(lines), "layouts")
        untimed_text = when(isnull("seen_at"), col("line_text"))
        decoded = decode_by_layout(lines, layouts).withColumn("line_text", untimed_text)
        decoded = workspace.store(decoded, "decoded-lines")

        files = broadcast_if_small(layouts.select(*FILE_KEYS))
        line_keys = (*FILE_KEYS, "line_id")
        sightings = drop_null_rows(decoded, "seen_at").select(
            *line_keys, *SIGHTING_RECORD.fields, utc_day("seen_at").alias("seen_day")
        )
        untimed = decoded.filter(isnull("seen_at")).select(
            *line_keys, "line_text", "file_day"
        )
        unusable_files = layouts.filter(~col("usable")).select(*FILE_KEYS, "header")
        return ImportResult(
            _replace_file_rows(sightings, files, f"{output}/sightings", "seen_day"),
            _replace_file_rows(untimed, files, f"{output}/untimed", "file_day"),
            BatchFolder(spark, f"{output}/unusable_files").save(unusable_files),
        )


def _replace_file_rows(
    df: DataFrame, files: DataFrame, path: str, day_column: str
) -> DataFrame:
    """Replace the rows from ``files``, rewriting every partition with their old or new rows."""
    existing = read_day_partitions(df.sparkSession, path, df.schema)
    stale_rows = existing.join(files, list(FILE_KEYS), "semi")
    days = stale_rows.select(day_column).union(df.select(day_column)).distinct()
    same_day = col(day_column).eqNullSafe(col("touched"))
    retained = existing.join(days.toDF("touched"), same_day, "semi").join(
        files, list(FILE_KEYS), "anti"
    )
    return overwrite_days_and_read(df.unionByName(retained), path, day_column, days)
