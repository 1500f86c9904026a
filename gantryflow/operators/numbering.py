"""Consecutive row numbers in a global order, without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from gantryflow.sources.scratch import materialize, checkpoint_partitions

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def is_first_in_partition() -> Column:
    """Return whether a row is the first in its partition."""
    return monotonically_increasing_id() % _ROWS_PER_PARTITION == 0


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    day_column: str | None = None,
) -> DataFrame:
    """Number rows from 1, sorted by ``order_by``, restarting each day if ``day_column`` is given.

    Rows are range-partitioned, numbered within each partition, and offset by a running total of
    the partition sizes. The result keeps that partitioning and sort order.
    """
    day_keys = [day_column] if day_column else []
    # Break ties on the source partition ID so that many identical rows do not cause skew.
    partitioned = (
        df.withColumn("_part", spark_partition_id())
        .repartitionByRange(*day_keys, *order_by, "_part")
        .sortWithinPartitions(*day_keys, *order_by)
        .withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # Sampled range bounds are nondeterministic; checkpoint so both uses below see the same ones.
    checkpointed = checkpoint_partitions(partitioned)

    cumulative_window = Window.partitionBy(*day_keys).orderBy("_part")
    offsets = (
        checkpointed.groupBy(*day_keys, "_part")
        .agg(count("*").alias("size"), F.max("_id").alias("last_id"))
        .select(
            *day_keys,
            "_part",
            (F.sum("size").over(cumulative_window) - col("last_id")).alias("_shift")
        )
    )
    # Safe to broadcast: range partitioning yields fewer offsets than partitions plus days.
    return checkpointed.join(
        broadcast(materialize(offsets, "shifts")), [*day_keys, "_part"]
    ).select((col("_id") + col("_shift")).alias(output_column), *df.columns)
