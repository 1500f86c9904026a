"""Queries for gate traffic, camera health and delivery lag."""

from pyspark.sql import DataFrame, SparkSession

from gantryflow.jobs import daily_tables
from gantryflow.operators import camera_health, delivery, gates, sketches
from gantryflow.plans.inputs import (
    new_output_path,
    load_passages,
    load_segments,
    load_sightings,
)


def gate_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each gate's lanes with their first sighting and share of the gate's sightings."""
    return gates.gate_lanes(load_sightings(spark, data_dir))


def lane_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the direction of travel per segment and lane."""
    return gates.infer_lane_directions(
        load_sightings(spark, data_dir), load_segments(spark, data_dir)
    )


def gate_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per gate and day."""
    return gates.find_peak_hours(load_sightings(spark, data_dir))


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings and distinct plates by day, gate and country, with all subtotals."""
    output_path = new_output_path(spark, "dashboard")
    return daily_tables.store_dashboard_totals(
        load_sightings(spark, data_dir), output_path
    )


def approx_distinct_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct plates per gate for each day and its trailing week."""
    table_path = new_output_path(spark, "plate-sketches")
    plate_sketches = daily_tables.store_plate_sketches(
        load_sightings(spark, data_dir), table_path
    )
    return sketches.estimate_daily_and_weekly_plates(plate_sketches)


def approx_gate_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection sizes of the plate sets for each pair of gates."""
    return sketches.estimate_gate_overlap(load_sightings(spark, data_dir))


def gate_miss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gate's miss rate for vehicles read by both adjacent gates."""
    return camera_health.compute_miss_rates(
        load_sightings(spark, data_dir), load_segments(spark, data_dir)
    )


def gate_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each gate's daily clock drift from upstream and downstream travel times."""
    return camera_health.estimate_clock_drift(load_passages(spark, data_dir))


def sightings_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sighting a global row number in event-time order."""
    return delivery.number_by_event_time(load_sightings(spark, data_dir))


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delivery lag of sightings per gate and day."""
    return delivery.build_lag_report(load_sightings(spark, data_dir))


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sightings per gate that watermark delays of 1 to 60 minutes would drop."""
    return delivery.count_watermark_drops(load_sightings(spark, data_dir))
