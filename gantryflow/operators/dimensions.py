"""Helpers for dimension tables, which scale with the road network or calendar, not with traffic."""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set, explode

MAX_BROADCAST_ROWS = 500_000

_is_small_cache: WeakKeyDictionary[DataFrame, dict[int, bool]] = WeakKeyDictionary()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows; else leave it to a shuffle join.

    The size check executes the plan once per DataFrame, so pass narrow, materialized tables.
    """
    is_small_by_limit = _is_small_cache.setdefault(df, {})
    if max_rows not in is_small_by_limit:
        is_small_by_limit[max_rows] = df.select().offset(max_rows).isEmpty()
    return broadcast(df) if is_small_by_limit[max_rows] else df


def cross_join_periods(df: DataFrame, calendar: DataFrame, column: str) -> DataFrame:
    """Repeat each row for every distinct day or hour in ``calendar[column]``.

    This builds the spine of a gapless time series, which is as large as the series itself.
    """
    periods = calendar.agg(collect_set(column)).scalar()
    repartitioned = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return repartitioned.withColumn(column, periods).withColumn(column, explode(column))
