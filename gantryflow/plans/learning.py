"""Queries that fit a model. Their results are approximate, so they have no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from gantryflow.models import (
    clusters,
    gate_flow,
    incidents,
    plate_recovery,
    travel_time,
)
from gantryflow.plans.inputs import (
    new_output_path,
    load_passages,
    load_segments,
    load_sightings,
)


def driver_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plates into three clusters by mean speed and mean travel time, slowest cluster first."""
    output_path = new_output_path(spark, "driving-styles")
    return clusters.cluster_driving_styles(load_passages(spark, data_dir), output_path)


def gate_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group gate-days into four clusters by hourly traffic profile."""
    output_path = new_output_path(spark, "day-shapes")
    return clusters.cluster_gate_days(load_sightings(spark, data_dir), output_path)


def travel_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last three days of passages with the travel time predicted at entry."""
    return travel_time.backtest_travel_times(
        load_passages(spark, data_dir),
        load_segments(spark, data_dir),
        new_output_path(spark, "travel-time"),
    ).predictions


def gate_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's hourly read counts per gate with forecasts based on earlier days."""
    output_path = new_output_path(spark, "gate-flow")
    return gate_flow.backtest_gate_flow(
        load_sightings(spark, data_dir), output_path
    ).predictions


def incident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incidents per segment, ruling out rush hours, clock drift and camera outages."""
    return incidents.detect_incidents(
        load_sightings(spark, data_dir), load_segments(spark, data_dir)
    )


def misread_plate_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unreadable and misread sightings to the most likely vehicle."""
    sightings = load_sightings(spark, data_dir)
    segments = load_segments(spark, data_dir)
    return plate_recovery.recover_plates(sightings, segments)
