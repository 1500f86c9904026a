"""Infer links between gates from observed traffic, independently of the segment table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from gantryflow.operators.graphs import shortest_paths
from gantryflow.operators.histograms import WEIGHT_COLUMN, weighted_median
from gantryflow.operators.network import SEGMENT_KEYS
from gantryflow.operators.passages import find_short_steps
from gantryflow.sources.scratch import materialize
from gantryflow.sources.sizing import limit_task_size

LINK_KEYS = ("from_gate", "to_gate")

# Minimum plausible travel time between two gates.
MIN_DRIVE_S = 60
MIN_LINK_PLATES = 5
# A link must carry at least 1/N of the distinct plates that leave its origin gate.
MIN_LINK_SHARE_DENOMINATOR = 20


def link_statistics(movements: DataFrame) -> DataFrame:
    """Aggregate rows of ``plate``, ``from_gate``, ``to_gate`` and ``seconds`` per link.

    Returns ``moves``, their ``median_s``, the link's distinct ``plates`` and the distinct
    ``from_plates`` across all links from its origin gate. Grouping sets compute the histogram and
    both distinct counts in a single pass. They triple the row count, so task size is limited.
    """
    is_histogram_row = col("seconds").isNotNull()
    grouping_sets = [
        [*LINK_KEYS, "seconds"],
        [*LINK_KEYS, "plate"],
        ["from_gate", "plate"],
    ]
    # The subtotal row (null to_gate) counts all plates leaving the origin gate, so it is the max.
    from_plates = F.max("plates").over(Window.partitionBy("from_gate"))
    links = (
        movements.groupingSets(grouping_sets, *LINK_KEYS, "seconds", "plate")
        .agg(count("*").alias("rows"))
        .groupBy(*LINK_KEYS, "seconds")
        .agg(
            F.sum(when(is_histogram_row, col("rows")).otherwise(1)).alias(WEIGHT_COLUMN)
        )
        .groupBy(*LINK_KEYS)
        .agg(
            F.sum(when(is_histogram_row, col(WEIGHT_COLUMN))).alias("moves"),
            F.sum(when(~is_histogram_row, col(WEIGHT_COLUMN))).alias("plates"),
            weighted_median("seconds").alias("median_s"),
        )
        .withColumn("from_plates", from_plates)
        .filter(col("to_gate").isNotNull())
    )
    with limit_task_size(movements):
        return materialize(links, "link-statistics")


def moves(sightings: DataFrame, min_s: int = 1) -> DataFrame:
    """Return the steps between different gates that took ``min_s`` to 1199 seconds."""
    return (
        find_short_steps(sightings, min_s)
        .filter(col("previous_gate") != col("gate"))
        .select("plate", "previous_gate", "gate", "gap_s")
        .toDF("plate", *LINK_KEYS, "seconds")
    )


def discover_segments(sightings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return every observed link and whether the segment table lists it, its reverse or neither."""
    forward_segments = segments.select(*SEGMENT_KEYS, lit("segment")).toDF(
        *LINK_KEYS, "forward"
    )
    backward_segments = segments.select(*SEGMENT_KEYS[::-1], lit("reversed")).toDF(
        *LINK_KEYS, "backward"
    )
    return (
        link_statistics(moves(sightings))
        .join(forward_segments, list(LINK_KEYS), "left")
        .join(backward_segments, list(LINK_KEYS), "left")
        .select(
            *LINK_KEYS,
            "moves",
            "plates",
            (col("plates") / col("from_plates")).alias("plate_share"),
            "median_s",
            coalesce("forward", "backward", lit("missing")).alias("listed"),
        )
    )


def fastest_routes(sightings: DataFrame) -> DataFrame:
    """Compute the minimum sum of median link times between every pair of connected gates.

    Links with few plates are artifacts of misreads and cloned plates, and are excluded.
    """
    has_min_support = (col("plates") >= MIN_LINK_PLATES) & (
        col("plates") * MIN_LINK_SHARE_DENOMINATOR >= col("from_plates")
    )
    links = link_statistics(moves(sightings, MIN_DRIVE_S)).filter(has_min_support)
    paths = shortest_paths(
        links.select(*LINK_KEYS, "median_s").toDF("source", "target", "cost")
    )
    return paths.select("source", "target", "cost", "hops").toDF(
        *LINK_KEYS, "total_s", "hops"
    )
