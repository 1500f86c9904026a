"""Deduplicate repeated camera reads into one row per gate crossing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from gantryflow.functions.clock import add_seconds
from gantryflow.operators.reads import (
    READ_KEYS,
    time_block_index,
    filter_valid_sightings,
)
from gantryflow.operators.runs import group_runs
from gantryflow.sources.scratch import checkpoint_partitions
from gantryflow.sources.sizing import limit_task_size

DOUBLE_READ_S = 3


def collapse_double_reads(
    sightings: DataFrame, max_gap_s: int = DOUBLE_READ_S
) -> DataFrame:
    """Merge consecutive sightings of a plate at a gate that are at most ``max_gap_s`` apart.

    Runs are first merged within time blocks and checkpointed. Only runs near a block boundary
    go through a second pass, which merges them across any number of blocks.
    """

    def merge_runs(intervals: DataFrame, *keys: str) -> DataFrame:
        return (
            group_runs(intervals, keys, "seen_at", "last_seen", max_gap_s)
            .agg(
                F.min("seen_at").alias("seen_at"),
                F.max("last_seen").alias("last_seen"),
                F.sum("copies").alias("copies"),
                min_by("lane", "seen_at").alias("lane"),
            )
            .drop("_run")
        )

    reads = (
        filter_valid_sightings(sightings)
        .groupBy(*READ_KEYS)
        .agg(count("*").alias("copies"), F.min("lane").alias("lane"))
        .withColumns(
            {"last_seen": col("seen_at"), "block": time_block_index("seen_at")}
        )
    )
    with limit_task_size(sightings):
        block_runs = checkpoint_partitions(
            merge_runs(reads, "plate", "gate", "block").drop("block")
        )
    is_complete = time_block_index(
        add_seconds("seen_at", -max_gap_s)
    ) == time_block_index(add_seconds("last_seen", max_gap_s))
    return block_runs.filter(is_complete).unionByName(
        merge_runs(block_runs.filter(~is_complete), "plate", "gate")
    )
