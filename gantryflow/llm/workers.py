"""Helpers for running Python on executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary, WeakSet

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from gantryflow.sources.filesystem import write_bytes
from gantryflow.sources.scratch import create_scratch_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Processing text in Python takes many times its size in memory, so Spark's 64 MB is too large.
BATCH_BYTES = 2 << 20
# Parquet options for rows of about 1 MB, so that each row group holds only a few rows.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_worker_cache: WeakKeyDictionary[Broadcast, Any] = WeakKeyDictionary()


class PerWorker:
    """An object that each Python worker builds from a broadcast value and caches across tasks.

    Intended for models, whose size does not grow with the data. The cached object is released
    when its broadcast variable is garbage collected.
    """

    def __init__(self, factory: Callable, value: Any):
        self._build = factory
        self._shared = SparkSession.active().sparkContext.broadcast(value)

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        if self._shared not in _worker_cache:
            _worker_cache[self._shared] = self._build(self._shared.value)
        return _worker_cache[self._shared]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size if it is not configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        folder = create_scratch_folder(spark, "gantryflow").path
        archive = f"{folder}/{folder.rpartition('/')[2]}.zip"
        write_bytes(spark, archive, _zip_library())
        spark.sparkContext.addPyFile(archive)
        _prepared_contexts.add(spark.sparkContext)


def map_values(func: Callable, result_type: str, *input_cols: Column | str) -> Column:
    """Apply ``func`` to each row's input values and return the result column."""
    return map_lists(lambda *lists: list(map(func, *lists)), result_type, *input_cols)


def map_lists(
    func: Callable[..., list], result_type: str, *input_cols: Column | str
) -> Column:
    """Batched ``map_values``: ``func`` takes one list per input column and returns a list."""
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(func(*(column.to_pylist() for column in columns)), arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(*input_cols)


def with_fields(df: DataFrame, struct: Column, field_names: Sequence[str]) -> DataFrame:
    """Evaluate a struct once and add the given fields as columns, replacing same-named columns."""
    struct_col = col(field_names[0])
    return df.withColumn(field_names[0], struct).withColumns(
        {name: struct_col[name] for name in field_names}
    )


def flat_map_rows(
    df: DataFrame, func: Callable, input_cols: Sequence[str], output_schema: str
) -> DataFrame:
    """Replace each row's ``input_cols`` with zero or more rows of ``output_schema``.

    ``func`` takes a row's input values and returns an array for each output column. All other
    columns are copied to every output row.
    """
    prepare_workers(df.sparkSession)
    passthrough_cols = [name for name in df.columns if name not in input_cols]
    schema = StructType(
        [*df.select(passthrough_cols).schema, *StructType.fromDDL(output_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = list(map(func, *(batch[name].to_pylist() for name in input_cols)))
            source_indices = np.repeat(
                np.arange(len(results)), [len(result[0]) for result in results]
            )
            columns = [batch[name].take(source_indices) for name in passthrough_cols]
            columns += map(np.concatenate, zip(*results))
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[list[dict]]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields lists of result rows."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in func(row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def batch_by_size(
    items: Iterable, size_of: Callable[[Any], int], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, ending each batch once it reaches or exceeds ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _zip_library() -> bytes:
    package = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
