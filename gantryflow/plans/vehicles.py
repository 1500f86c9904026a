"""Queries about individual plates and vehicles."""

from pyspark.sql import DataFrame, SparkSession

from gantryflow.operators import convoys, enforcement, plates, reads
from gantryflow.plans.inputs import load_passages, load_segments, load_sightings


def plate_sighting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each plate's sightings and its non-null values per field."""
    return plates.count_sightings(load_sightings(spark, data_dir))


def plate_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number every plate's reads in time order and link each to the previous read."""
    return reads.build_timelines(load_sightings(spark, data_dir))


def top_plates_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten plates by sighting count for each day."""
    return plates.get_daily_top_plates(load_sightings(spark, data_dir))


def top_plate_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sightings of the most frequently seen plate."""
    return plates.plate_trace(load_sightings(spark, data_dir))


def plate_country_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each plate's country by majority vote over its sightings."""
    return plates.resolve_countries(load_sightings(spark, data_dir))


def cloned_plate_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates read at two different gates less than a minute apart."""
    return plates.find_suspected_clones(load_sightings(spark, data_dir))


def repeat_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates that averaged over 130 km/h on a segment on at least two days."""
    return plates.find_repeat_speeders(load_passages(spark, data_dir))


def speeding_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst speeding offence per plate and day, excluding clones and clock errors."""
    sightings = load_sightings(spark, data_dir)
    segments = load_segments(spark, data_dir)
    return enforcement.speeding_offences(sightings, segments)


def convoy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plate pairs that stayed within two seconds of each other on three or more segments."""
    return convoys.convoy_pairs(load_passages(spark, data_dir))


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plates into convoys: the connected components of plates that drive together."""
    return convoys.convoy_groups(convoys.convoy_links(load_passages(spark, data_dir)))
