"""Each plate's reads in time order, however much of the traffic one plate holds.

The code given to unreadable plates can hold a third of all rows, so no window here spans the
reads of a whole plate. Copies are dropped first, by an aggregation, and the rest is split into
blocks of time. A block then has at most one read per gate and second, at any volume.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    row_number,
    sequence,
)

from gantryflow.functions.clock import (
    HOUR_S,
    add_seconds,
    period_index,
    seconds_between,
)

READ_KEYS = ("plate", "gate", "seen_at")
BLOCK_S = 4 * HOUR_S

_PREVIOUS_READ_LAGS = {"previous_gate": ("gate", 1), "previous_at": ("seen_at", 1)}


def time_block_index(time: Column | str) -> Column:
    """The number of the time block holding ``time``."""
    return period_index(time, BLOCK_S)


def filter_valid_sightings(sightings: DataFrame) -> DataFrame:
    """The sightings that have a plate, a gate and a time."""
    return drop_null_rows(sightings, *READ_KEYS)


def drop_null_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows with none of ``columns`` null, as filters that reach the file scan."""
    for name in columns:
        rows = rows.filter(col(name).isNotNull())
    return rows


def deduplicate_reads(sightings: DataFrame) -> DataFrame:
    """The distinct (plate, gate, seen_at) with none null."""
    return filter_valid_sightings(sightings).select(*READ_KEYS).distinct()


def with_previous_read_within(
    reads: DataFrame, reach_s: int, extra: Mapping[str, tuple[str, int]] | None = None
) -> DataFrame:
    """Add ``previous_gate``, ``previous_at`` and ``gap_s``, looking back ``reach_s`` seconds.

    ``extra`` maps further new columns to (column, number of reads back). Values of reads older
    than the reach may be null but are never wrong. The last reads of each block are lent to
    the next one, so a single shuffle is enough.
    """
    blocks = sequence(
        time_block_index("seen_at"), time_block_index(add_seconds("seen_at", reach_s))
    )
    return (
        reads.withColumn("_block", explode(blocks))
        .withColumns(
            _lag_columns({**_PREVIOUS_READ_LAGS, **(extra or {})}, "plate", "_block")
        )
        .filter(col("_block") == time_block_index("seen_at"))
        .withColumn("gap_s", seconds_between("previous_at", "seen_at"))
        .drop("_block")
    )


def with_previous_read(reads: DataFrame) -> DataFrame:
    """Add ``previous_gate``, ``previous_at`` and ``gap_s``, however long ago that read was.

    Only the first and last read of each block take part in the pass across blocks.
    """
    linked = _with_previous_read_in_block(reads)
    inner = linked.filter(~col("_opens"))
    stitched = (
        linked.filter(col("_opens") | col("_closes"))
        .withColumns(_lag_columns(_PREVIOUS_READ_LAGS, "plate"))
        .filter("_opens")
    )
    return inner.unionByName(stitched).select(
        *reads.columns,
        *_PREVIOUS_READ_LAGS,
        seconds_between("previous_at", "seen_at").alias("gap_s")
    )


def build_timelines(sightings: DataFrame) -> DataFrame:
    """Every read with its number in the plate's history, its copies and the read before it."""
    reads = (
        filter_valid_sightings(sightings)
        .groupBy(*READ_KEYS)
        .agg(count("*").alias("copies"))
    )
    in_block = _read_order_window("plate", "_block")
    # The sides of the join below share one scan and shuffle only if both read ``copies`` and
    # neither gets the not-null filter of an inner join.
    local = (
        _with_previous_read_in_block(reads)
        .withColumn("_closes", lead("copies").over(in_block).isNull())
        .withColumn("_step", row_number().over(in_block))
    )
    across = _read_order_window("plate")
    carried = local.filter("_closes").select(
        "plate",
        "_block",
        (F.sum("_step").over(across) - col("_step")).alias("steps_before"),
        lag("gate").over(across).alias("carried_gate"),
        lag("seen_at").over(across).alias("carried_at"),
    )
    return local.join(carried, ["plate", "_block"], "left").select(
        "plate",
        (col("steps_before") + col("_step")).alias("step_no"),
        "gate",
        "seen_at",
        "copies",
        coalesce("previous_gate", "carried_gate").alias("previous_gate"),
        seconds_between(coalesce("previous_at", "carried_at"), "seen_at").alias(
            "gap_s"
        ),
    )


def _read_order_window(*partition: str) -> WindowSpec:
    return Window.partitionBy(*partition).orderBy("seen_at", "gate")


def _lag_columns(
    wanted: Mapping[str, tuple[str, int]], *partition: str
) -> dict[str, Column]:
    window = _read_order_window(*partition)
    return {
        name: lag(column, back).over(window) for name, (column, back) in wanted.items()
    }


def _with_previous_read_in_block(reads: DataFrame) -> DataFrame:
    following = lead("gate").over(_read_order_window("plate", "_block"))
    return (
        reads.withColumn("_block", time_block_index("seen_at"))
        .withColumns(
            {
                **_lag_columns(_PREVIOUS_READ_LAGS, "plate", "_block"),
                "_closes": following.isNull(),
            }
        )
        .withColumn("_opens", col("previous_at").isNull())
    )
