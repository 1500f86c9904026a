"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``.

What is stored there survives the loss of any executor. Only a session that runs on one
machine may go without the setting.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gantryflow.session import changed_settings, is_local_mode
from gantryflow.sources.filesystem import TemporaryFolder
from gantryflow.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Without this setting, shuffle files remain until their query plan is garbage collected.
_PROMPT_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_folder = TemporaryFolder(
        spark, f"file://{tempfile.gettempdir()}", "gantryflow"
    )
    spark.sparkContext.setCheckpointDir(temp_folder.path)
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create an empty temporary folder under the shared folder."""
    return TemporaryFolder(spark, get_shared_folder(spark), label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a scratch table and read them back.

    This truncates the lineage, avoids recomputation across consumers, and gives the optimizer
    accurate size statistics.
    """
    return write_table(
        rows, f"{create_scratch_folder(rows.sparkSession, label).path}/rows"
    )


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize rows and compute the named aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df, label), observation.get


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an ``Observation`` whose metrics are available after a write."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation


class ScratchWorkspace:
    """A context manager that stores intermediate tables and deletes them on exit.

    Inside the block, each step's shuffle files are deleted as soon as the step finishes. The
    final result must be stored outside the workspace, for example with ``materialize``.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, TemporaryFolder] = {}
        self._settings = ExitStack()

    def __enter__(self) -> Self:
        self._settings.enter_context(
            changed_settings(self._spark, _PROMPT_SHUFFLE_CLEANUP)
        )
        return self

    def __exit__(self, *_) -> None:
        with self._settings:
            self.release(*self._folders)

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Write rows to a scratch table in this workspace and read them back."""
        folder = create_scratch_folder(self._spark, label)
        stored_df = write_table(rows, f"{folder.path}/rows")
        self._folders[stored_df] = folder
        return stored_df

    def store_with(
        self, rows: DataFrame, label: str, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Store rows and compute the named aggregate metrics in the same pass."""
        observed_df, observation = observe_metrics(rows, **metrics)
        return self.store(observed_df, label), observation.get

    def release(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables, ignoring any that this workspace does not own."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block, preserving its lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to freeze its partitioning and the row order in each partition."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()
