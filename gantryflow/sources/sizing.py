"""Task size limits, so that larger inputs produce more tasks rather than larger ones.

Spark sizes tasks by compressed bytes. A sighting takes about ten bytes compressed but over a
hundred in each hash table or sort, so a default-sized task needs gigabytes of memory or spills.
"""

import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from gantryflow.session import changed_settings

TASK_BYTES = 16 << 20
# Above this partition count, shuffle tracking overhead outweighs the cost of spilling.
MAX_PARTITIONS = 20_000
AUTO_BROADCAST_BYTES = 256 << 10

# Shuffle data is several times larger than its Parquet source. AQE coalesces excess partitions.
_SHUFFLE_GROWTH = 4
_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_THRESHOLD = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_UNKNOWN_BYTES = 2**63 - 1


def limit_task_size(rows: DataFrame) -> AbstractContextManager:
    """Temporarily limit tasks that scan or shuffle ``rows`` to about ``TASK_BYTES`` each.

    This applies to actions executed in the ``with`` block, not to plans that are only built
    there. Session settings for smaller tasks or more partitions are preserved.
    """
    conf = rows.sparkSession.conf
    settings = {
        key: str(min(TASK_BYTES, _parse_byte_size(conf.get(key)))) for key in _SIZES
    }
    current = int(
        conf.get(_PARTITIONS, None) or conf.get("spark.sql.shuffle.partitions")
    )
    target = min(
        MAX_PARTITIONS, _estimate_source_bytes(rows) * _SHUFFLE_GROWTH // TASK_BYTES
    )
    return changed_settings(
        rows.sparkSession, {**settings, _PARTITIONS: str(max(current, target))}
    )


def limit_auto_broadcast(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the automatic broadcast join thresholds at ``AUTO_BROADCAST_BYTES``.

    Narrow rows take many times their compressed size in a hash table, and each broadcast stays
    in memory until it is garbage collected, so memory use accumulates across chained joins.
    Broadcast hints and lower session thresholds still apply.
    """
    current = spark.conf.get(_THRESHOLD)
    limits = {
        _THRESHOLD: current,
        _ADAPTIVE_THRESHOLD: spark.conf.get(_ADAPTIVE_THRESHOLD, current),
    }
    settings = {
        key: str(min(AUTO_BROADCAST_BYTES, _parse_byte_size(size)))
        for key, size in limits.items()
    }
    return changed_settings(spark, settings)


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate total input size from plan statistics, skipping sources of unknown size."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
