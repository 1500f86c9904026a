"""Tables partitioned by day, which any Parquet or text reader can read directly."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from gantryflow.sources import filesystem

REPLACED_DIR = "_replaced"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_day_partitions(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table partitioned by day, with its columns in ``schema`` order."""
    filesystem.make_folder(spark, path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def rebalance_by_day(df: DataFrame, day_column: str) -> DataFrame:
    """Rebalance rows by day to avoid every task writing a small file to every partition.

    Adaptive query execution splits a large day across as many tasks as needed.
    """
    return df.hint("rebalance", day_column)


def overwrite_day_partitions(
    df: DataFrame,
    path: str,
    day_column: str,
    covered_df: DataFrame,
    file_format: str = "parquet",
) -> None:
    """Overwrite the day partitions that a run covers, leaving all others untouched.

    These are the days in ``day_column`` of either ``df`` or ``covered_df``, so a covered day
    that no longer has rows is also removed, which a dynamic partition overwrite would miss.
    No files are deleted: previous versions are moved to ``<path>/_replaced``, which readers
    ignore, so that a bad run can be rolled back.
    """
    spark, prefix = df.sparkSession, f"{day_column}="
    with filesystem.create_staging_folder(spark, path) as staging_dir:
        df.write.format(file_format).partitionBy(day_column).save(f"{staging_dir}/days")
        target_days = staged_days = set(
            filesystem.list_names(spark, f"{staging_dir}/days", prefix)
        )
        existing_days = set(filesystem.list_names(spark, path, prefix))
        if existing_days - staged_days:
            day = coalesce(col(day_column).cast("string"), lit(_NULL_PARTITION))
            target_days = staged_days | {
                prefix + value for value in covered_df.agg(collect_set(day)).first()[0]
            }

        backup_dir = f"{path}/{REPLACED_DIR}/{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S.%f}"
        for partition in sorted(target_days):
            if partition in existing_days:
                filesystem.rename(
                    spark, f"{path}/{partition}", f"{backup_dir}/{partition}"
                )
            if partition in staged_days:
                filesystem.rename(
                    spark, f"{staging_dir}/days/{partition}", f"{path}/{partition}"
                )


def overwrite_days_and_read(
    df: DataFrame, path: str, day_column: str, covered_df: DataFrame
) -> DataFrame:
    """Run ``overwrite_day_partitions`` on a Parquet table and read back the whole table."""
    overwrite_day_partitions(
        rebalance_by_day(df, day_column), path, day_column, covered_df
    )
    return read_day_partitions(df.sparkSession, path, df.schema)


def append_to_day_partitions(
    df: DataFrame, path: str, day_column: str, batch_id: int
) -> None:
    """Append a batch to a Parquet table, as a ``batch=<number>`` folder in each of its days.

    Retries are idempotent: a rerun adds only the days that the batch has not yet committed.
    """
    append_batches(df.withColumn("batch", lit(batch_id)), path, day_column)


def append_batches(df: DataFrame, path: str, day_column: str) -> None:
    """Append like ``append_to_day_partitions``, taking batch IDs from the ``batch`` column."""
    spark = df.sparkSession
    with filesystem.create_staging_folder(spark, path) as staging_dir:
        writer = rebalance_by_day(df, day_column).write
        writer.partitionBy(day_column, "batch").parquet(f"{staging_dir}/days")
        for day_dir in filesystem.list_names(
            spark, f"{staging_dir}/days", f"{day_column}="
        ):
            for batch_dir in filesystem.list_names(
                spark, f"{staging_dir}/days/{day_dir}", "batch="
            ):
                target_path = f"{path}/{day_dir}/{batch_dir}"
                if not filesystem.exists(spark, target_path):
                    filesystem.rename(
                        spark, f"{staging_dir}/days/{day_dir}/{batch_dir}", target_path
                    )
