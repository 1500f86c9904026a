"""Join helpers that keep partitions balanced when join keys are skewed."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from gantryflow.session import changed_settings

BROADCAST_BYTES = 2 << 20
_BYTES_PER_FIELD = 16
_HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def skew_aware_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join narrow rows to a materialized lookup table that has one row per ``key``.

    The table's ``uses`` column holds each key's frequency in ``rows``. An entry is broadcast if its
    share of all uses exceeds its share of ``BROADCAST_BYTES``, which caps the broadcast at that
    size. Rows with these hot keys are spread evenly across the shuffle that joins the other keys.
    """
    entry_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in table.schema
    )
    usage_fraction = col("uses") / table.select(F.sum("uses")).scalar()
    is_hot = usage_fraction > entry_bytes / BROADCAST_BYTES

    value_columns = [name for name in table.columns if name != key]
    hot_entries = table.filter(is_hot).select(key, struct(*value_columns).alias("_hot"))
    cold_entries = table.filter(~is_hot).select(
        col(key).alias("_key"), struct(*value_columns).alias("_cold")
    )
    shuffle_key = when(col("_hot").isNull(), xxhash64(key)).otherwise(
        xxhash64(*rows.columns)
    )
    return (
        rows.join(broadcast(hot_entries), key, "left")
        .join(
            cold_entries,
            (shuffle_key == xxhash64("_key")) & (col(key) == col("_key")),
            "left",
        )
        .withColumn("_entry", coalesce("_hot", "_cold"))
        .select(*rows.columns, "_entry.*")
    )


def join_document_results(
    docs: DataFrame, key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Join documents, each nested in a ``doc`` struct, to their per-document results.

    ``results`` is keyed by ``doc_id`` and a ``doc_key`` computed with the ``key`` expression.
    Nesting prevents name collisions between document columns and result columns.
    """
    nested_docs = docs.select(key.alias("doc_key"), struct("*").alias("doc"))
    renamed_results = results.withColumnsRenamed({"doc_key": "_key", "doc_id": "_id"})
    join_condition = (col("doc_key") == col("_key")) & col("doc.doc_id").eqNullSafe(
        col("_id")
    )
    return nested_docs.join(renamed_results, join_condition, how).drop("_key", "_id")


def prefer_shuffled_hash_join(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which AQE prefers shuffled hash joins to sort-merge joins.

    This avoids the sort when every partition on one side is small enough at runtime.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return changed_settings(spark, {_HASH_JOIN_SETTING: advisory_size})


def _estimate_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StructType):
        return sum(_estimate_bytes(value[field.name], field.dataType) for field in kind)
    if isinstance(kind, StringType | BinaryType):
        return _BYTES_PER_FIELD + coalesce(octet_length(value), lit(0))
    return _BYTES_PER_FIELD
