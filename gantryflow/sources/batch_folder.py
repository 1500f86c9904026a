"""An append-only Parquet sink that writes each numbered batch exactly once."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from gantryflow.sources import filesystem
from gantryflow.sources.literals import create_literal_table

_BATCH_PREFIX = "batch="
# Spark part file names contain the partition index and a file counter within that partition.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.")


def write_once(
    df: DataFrame, folder: str, name: str, split_by: Sequence[str] = ()
) -> None:
    """Atomically write ``df`` to ``<folder>/<name>``, unless that path already exists.

    The rows are written to a hidden staging folder and renamed, so this relies on the same
    atomic rename that Spark's streaming checkpoints require.
    """
    _create_if_absent(
        df.sparkSession, folder, name, df.write.partitionBy(*split_by).parquet
    )


def read_folders(
    spark: SparkSession, schema: StructType | str, folders: list[str]
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if not folders:
        return create_literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders)


@dataclass(frozen=True)
class BatchFolder:
    """A folder with one subfolder ``batch=<number>`` per batch. Batches are never rewritten."""

    spark: SparkSession
    path: str

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = filesystem.list_names(self.spark, self.path, _BATCH_PREFIX)
        return sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in names)

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def append(self, df: DataFrame, batch: int, split_by: Sequence[str] = ()) -> None:
        """Append a batch. This is a no-op if the batch ID already exists."""
        write_once(df, self.path, f"{_BATCH_PREFIX}{batch}", split_by)

    def append_in_order(
        self,
        df: DataFrame,
        batch: int,
        order_by: Sequence[str],
        max_rows_per_file: int = 0,
    ) -> None:
        """Append a batch so that a stream reads it in ``order_by`` order at any micro-batch size.

        A stream reads files by modification time. With the times left by parallel tasks, a file
        of later rows could advance the watermark, and the earlier rows would be dropped as late.
        If ``msg_id`` is missing, it is generated to increase in sort order.
        ``max_rows_per_file`` caps the rows in each file; 0 means no limit.
        """
        sorted_df = df.orderBy(*order_by) if order_by else df
        if "msg_id" not in df.columns:
            sorted_df = sorted_df.withColumn(
                "msg_id", monotonically_increasing_id() + 1
            )

        def write(folder: str) -> None:
            sorted_df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(
                folder
            )
            part_files = (
                filesystem.list_names(self.spark, folder, "part-") if order_by else []
            )
            part_files.sort(
                key=lambda name: tuple(
                    map(int, _PART_FILE_PATTERN.match(name).groups())
                )
            )
            filesystem.set_increasing_mtimes(
                self.spark, (f"{folder}/{name}" for name in part_files)
            )

        _create_if_absent(self.spark, self.path, f"{_BATCH_PREFIX}{batch}", write)

    def read(self, schema: str) -> DataFrame:
        """Read all batches, with the ``batch`` partition column last."""
        filesystem.make_folder(self.spark, self.path)
        full_schema = StructType.fromDDL(f"{schema}, batch bigint")
        return (
            self.spark.read.schema(full_schema)
            .parquet(self.path)
            .select(*full_schema.names)
        )

    def read_last(
        self, schema: StructType | str, before: int | None = None
    ) -> DataFrame:
        """Read the latest batch, or the latest with an ID below ``before`` if given."""
        # Fast path: avoid listing all batches when a stream asks for its previous batch.
        if before and filesystem.exists(
            self.spark, f"{self.path}/{_BATCH_PREFIX}{before - 1}"
        ):
            batch_ids = [before - 1]
        else:
            batch_ids = [
                batch for batch in self.batches() if before is None or batch < before
            ][-1:]
        return read_folders(
            self.spark, schema, [f"{self.path}/{_BATCH_PREFIX}{n}" for n in batch_ids]
        )

    def save(self, df: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the next batch and read it back."""
        self.append(df, self.next_batch(), split_by)
        return self.read_last(df.schema)

    def stream(self, schema: str, **options: str) -> DataFrame:
        """Read the Parquet files in the folder and its subfolders as a stream."""
        filesystem.make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(schema).options(**options)
        return reader.parquet(self.path, recursiveFileLookup=True)


def _create_if_absent(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> None:
    target_path = f"{folder}/{name}"
    if not filesystem.exists(spark, target_path):
        with filesystem.create_staging_folder(spark, folder) as staging_dir:
            write(f"{staging_dir}/rows")
            filesystem.rename(spark, f"{staging_dir}/rows", target_path)
