"""Read and write Parquet tables with explicit schemas."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gantryflow import schemas
from gantryflow.functions.clock import in_day_range, utc_day
from gantryflow.sources.batch_folder import BatchFolder
from gantryflow.sources.literals import create_literal_table

BUILT_IN = "built-in"

# Two motorway carriageways in driving order: entry gate, exit gate, length in km.
BUILT_IN_SEGMENTS = (
    (27, 9, 8.48),
    (9, 26, 17.42),
    (26, 10, 6.0),
    (10, 18, 12.3),
    (18, 23, 14.0),
    (23, 15, 17.6),
    (15, 5, 7.7),
    (5, 8, 10.9),
    (8, 3, 6.9),
    (3, 13, 9.8),
    (22, 1, 10.6),
    (1, 12, 10.9),
    (12, 25, 7.7),
    (25, 20, 17.7),
    (20, 2, 13.8),
    (2, 16, 14.1),
    (16, 4, 14.0),
    (4, 21, 25.7),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return read_path(spark, f"{data_dir}/{name}.parquet", schemas.TABLE_SCHEMAS[name])


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows as Parquet and read them back. The folder must not already exist."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def read_path(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a path as CSV with a header if it ends in ``.csv``, otherwise as Parquet."""
    return _scan(spark, path, schema).select(StructType.fromDDL(schema).names)


def read_sightings(
    spark: SparkSession,
    path: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Read sightings in a date range, with partition pruning if partitioned by ``seen_day``."""
    df = _scan(spark, path, schemas.SIGHTINGS_SCHEMA)
    day = df["seen_day"] if "seen_day" in df.columns else utc_day("seen_at")
    filtered_df = df.filter(in_day_range(day, first_day, last_day))
    return filtered_df.select(StructType.fromDDL(schemas.SIGHTINGS_SCHEMA).names)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read segments from the built-in table, a batch folder's latest version, or a plain path."""
    if path == BUILT_IN:
        return create_literal_table(spark, BUILT_IN_SEGMENTS, schemas.SEGMENTS_SCHEMA)
    versions = BatchFolder(spark, path)
    if versions.batches():
        return versions.read_last(schemas.SEGMENTS_SCHEMA)
    return read_path(spark, path, schemas.SEGMENTS_SCHEMA)


def _scan(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema``, followed by any partition columns."""
    reader = spark.read.schema(schema)
    return (
        reader.csv(path, header=True) if path.endswith(".csv") else reader.parquet(path)
    )
