"""Gaps-and-islands grouping of time intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pyspark.sql.group import GroupedData

from gantryflow.functions.clock import seconds_between


def group_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    max_gap_s: int,
) -> GroupedData:
    """Group the intervals of each key into maximal runs with no gap over ``max_gap_s``.

    All intervals of a key are shuffled to one partition, so callers should pre-aggregate to about
    one interval per time slot.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(start_column, end_column)
    max_previous_end = F.max(end_column).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_opens", seconds_between(max_previous_end, start_column) > max_gap_s
        )
        .withColumn("_run", count_if("_opens").over(ordered_window))
        .groupBy(*keys, "_run")
    )
