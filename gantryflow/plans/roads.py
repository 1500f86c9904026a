"""Queries about traffic on segments, routes and the network as a whole."""

from pyspark.sql import DataFrame, SparkSession

from gantryflow.operators import enforcement, links, routing, traffic, trips
from gantryflow.plans.inputs import load_passages, load_segments, load_sightings


def segment_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed percentiles per segment and hour of day, for weekdays and weekends."""
    return traffic.compute_speed_profile(load_passages(spark, data_dir))


def approx_travel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate travel-time percentiles per segment and day."""
    return traffic.estimate_travel_quantiles(load_passages(spark, data_dir))


def segment_flow_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled ten-minute time series of flow, speed and density for every segment."""
    return traffic.compute_flow_density(
        load_passages(spark, data_dir), load_segments(spark, data_dir)
    )


def segment_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent vehicles per segment and day."""
    return traffic.compute_peak_load(load_passages(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each segment's congestion episodes and the total delay in each."""
    return traffic.find_congestion_episodes(load_passages(spark, data_dir))


def segment_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer gate-to-gate links from consecutive reads and compare them with the segment table."""
    return links.discover_segments(
        load_sightings(spark, data_dir), load_segments(spark, data_dir)
    )


def segment_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's listed length with the length implied by its travel times."""
    return enforcement.check_segment_lengths(
        load_passages(spark, data_dir), load_segments(spark, data_dir)
    )


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest travel time between any two gates over the observed links."""
    return links.fastest_routes(load_sightings(spark, data_dir))


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and median duration per origin and destination gate."""
    return trips.origin_destination_matrix(trips.trips(load_sightings(spark, data_dir)))


def commuter_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of weekday trips made by regular commuters per origin and destination."""
    return trips.find_commuter_routes(trips.trips(load_sightings(spark, data_dir)))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean travel time of uninterrupted drives along every gate-to-gate route."""
    return routing.route_travel_times(
        load_passages(spark, data_dir), load_segments(spark, data_dir)
    )


def corridor_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-to-end travel time of each chain of segments per departure hour."""
    return routing.compute_corridor_travel_times(
        load_passages(spark, data_dir), load_segments(spark, data_dir)
    )


def missed_gate_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the gate crossings that cameras missed between two reads of a plate."""
    return routing.interpolate_missed_gates(
        load_sightings(spark, data_dir), load_segments(spark, data_dir)
    )
