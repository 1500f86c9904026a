"""Queries that match stored sightings to segments and pair them."""

from pyspark.sql import DataFrame, SparkSession

from gantryflow.jobs import daily_tables
from gantryflow.operators import crossings, network, pairs, passages
from gantryflow.plans.inputs import new_output_path, load_segments, load_sightings
from gantryflow.sources.scratch import materialize
from gantryflow.sources.sizing import limit_task_size


def sighting_segment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each sighting to the segments that start or end at its gate."""
    sightings = load_sightings(spark, data_dir).drop("received_at")
    return network.match_segments(
        sightings, load_segments(spark, data_dir), keep_unmatched=True
    )


def unmatched_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the traffic that cannot be paired because its gate belongs to no segment."""
    return daily_tables.store_unmatched(
        load_sightings(spark, data_dir),
        load_segments(spark, data_dir),
        new_output_path(spark, "unmatched"),
    )


def pairs_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last sighting times and count per sliding window, plate and segment."""
    return pairs.windowed_pairs(
        _load_matched_sightings(spark, data_dir, keep_unmatched=True)
    )


def pairs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last sighting times and count per day, plate and segment."""
    return daily_tables.store_daily_pairs(
        load_sightings(spark, data_dir),
        load_segments(spark, data_dir),
        new_output_path(spark, "pairs"),
    )


def latest_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plate's latest speed from stored sightings, as the streaming pipeline does."""
    return pairs.get_latest_speeds(
        pairs.windowed_pairs(_load_matched_sightings(spark, data_dir))
    )


def segment_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open minus complete pairs per sliding window and segment, from stored sightings."""
    windowed_pairs = pairs.windowed_pairs(
        _load_matched_sightings(spark, data_dir), together=True
    )
    with limit_task_size(windowed_pairs):
        return materialize(
            pairs.sum_presence_by_window(pairs.deduplicate_pairs(windowed_pairs)),
            "presence",
        )


def segment_plates_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plates by the last segment they completed in each sliding window."""
    return pairs.count_plates_by_last_segment(
        pairs.windowed_pairs(_load_matched_sightings(spark, data_dir))
    )


def pairing_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the two-sighting pairing rule is correct, wrong or inconclusive per segment."""
    return pairs.audit_pairing_rule(_load_matched_sightings(spark, data_dir))


def pairs_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair consecutive reads at a segment's entry and exit gates, with travel time and speed."""
    return passages.strict_pairs(
        load_sightings(spark, data_dir), load_segments(spark, data_dir)
    )


def pair_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each segment's strict pairs captured by windows of 10 to 60 minutes."""
    return passages.compute_window_coverage(pairs_strict(spark, data_dir))


def occupancy_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, confirmed exits and their difference per sliding window and segment."""
    return passages.compute_occupancy(
        load_sightings(spark, data_dir), load_segments(spark, data_dir)
    )


def double_reads_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per gate crossing, merging sightings up to three seconds apart."""
    return crossings.collapse_double_reads(load_sightings(spark, data_dir))


def _load_matched_sightings(
    spark: SparkSession, data_dir: str, keep_unmatched: bool = False
) -> DataFrame:
    sightings = load_sightings(spark, data_dir)
    segments = load_segments(spark, data_dir)
    return pairs.match_valid_sightings(sightings, segments, keep_unmatched)
