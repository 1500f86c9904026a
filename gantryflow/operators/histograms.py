"""Exact percentiles from histograms.

Durations are whole seconds, so they have low cardinality regardless of group size. Counting
them first lets map-side partial aggregation shrink skewed groups before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile, when

WEIGHT_COLUMN = "weight"


def build_histogram(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Group by ``columns`` and return each group's row count as ``weight``."""
    return df.groupBy(*columns).agg(count("*").alias(WEIGHT_COLUMN))


def weighted_percentile(column: Column | str, fraction: float | list[float]) -> Column:
    """Return the weighted, linearly interpolated percentile(s) of a histogram column."""
    return percentile(column, fraction, col(WEIGHT_COLUMN))


def weighted_median(column: Column | str) -> Column:
    """Return a histogram column's weighted median, averaging the middle two for an even count."""
    return weighted_percentile(column, 0.5)


def weighted_sum(column: str) -> Column:
    """Return the weighted sum of a histogram column."""
    return F.sum(col(column) * col(WEIGHT_COLUMN))


def weighted_count(condition: Column) -> Column:
    """Count the source rows that satisfy ``condition`` by summing their histogram weights."""
    return F.sum(when(condition, col(WEIGHT_COLUMN)).otherwise(0))
