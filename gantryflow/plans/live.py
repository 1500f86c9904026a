"""Queries that replay a recorded feed through a streaming job and return its final result.

Every job is stopped and resumed during the replay, and no rows are dropped as late data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gantryflow.plans.inputs import (
    new_output_path,
    load_passages,
    load_segments,
    load_sightings,
)
from gantryflow.sources.tables import read_table
from gantryflow.streaming import (
    chains,
    gates,
    pairing,
    presence,
    reception,
    speeds,
    vehicles,
)
from gantryflow.streaming.job import StreamJob
from gantryflow.streaming.replay import Recording, replay
from gantryflow.streaming.styles import driving_styles_job

JobBuilder = Callable[..., StreamJob]


def stream_sightings_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every sighting message into a typed row."""
    return _replay_sighting_feed(spark, data_dir, reception.decode_job).drop(
        "received_at"
    )


def stream_sightings_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sighting messages rejected from the live feed as invalid or future-dated."""
    inputs = {
        "segments": load_segments(spark, data_dir),
        "rejected": new_output_path(spark, "rejected"),
    }
    rejected = _replay_sighting_feed(spark, data_dir, reception.screen_job, **inputs)
    return rejected.select("msg_id", "reason", "received_at")


def stream_sightings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by plate, gate and event time, keeping the first."""
    return _replay_sighting_feed(spark, data_dir, reception.dedup_job).drop(
        "received_at"
    )


def stream_archive_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the sighting feed and summarize the archive per day and gate."""
    return reception.summarize_archive(
        _replay_sighting_feed(spark, data_dir, reception.archive_job)
    )


def stream_gate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published pair per sliding window, plate and segment."""
    segments = load_segments(spark, data_dir)
    return _replay_sighting_feed(
        spark, data_dir, pairing.gate_pairs_job, segments=segments
    )


def stream_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plate's last known gate and the next gate downstream."""
    segments = load_segments(spark, data_dir)
    return _replay_sighting_feed(
        spark, data_dir, vehicles.last_position_job, segments=segments
    )


def stream_chain_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plate's latest speed from sighting messages via a pair feed."""
    segments = load_segments(spark, data_dir)
    return _replay_sighting_feed(spark, data_dir, chains.speed_chain, segments=segments)


def stream_chain_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signed vehicle counts per window and segment from sighting messages via a pair feed."""
    segments = load_segments(spark, data_dir)
    return _replay_sighting_feed(
        spark, data_dir, chains.presence_chain, segments=segments
    )


def stream_chain_plate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plate's driving features from sighting messages via a daily pair feed."""
    segments = load_segments(spark, data_dir)
    return _replay_sighting_feed(
        spark, data_dir, chains.plate_features_chain, segments=segments
    )


def pair_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pair feed into a table and return the latest state of each pair."""
    return _replay_pair_feed(spark, data_dir, pairing.pair_table_job)


def stream_latest_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plate's latest completed segment on the pair feed, with travel time and speed."""
    return _replay_pair_feed(spark, data_dir, speeds.latest_speed_job)


def stream_travel_times_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the travel-time message published for each complete pair."""
    published = _replay_pair_feed(spark, data_dir, speeds.travel_times_job)
    return published.select("msg_id", "travel_s", "lag_s", "payload")


def stream_segment_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed vehicle count per sliding window and segment."""
    return _replay_pair_feed(spark, data_dir, presence.segment_presence_job)


def stream_segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time and speed per sliding window and segment."""
    return _replay_pair_feed(spark, data_dir, speeds.segment_speeds_job)


def stream_slowdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag slow windows per segment, using 1.5 times the historical travel time as the threshold."""
    passages = load_passages(spark, data_dir)
    return _replay_pair_feed(
        spark, data_dir, speeds.slowdown_alerts_job, passages=passages
    )


def stream_driver_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plate's running means and driving-style cluster.

    The three clusters are updated from the pair feed.
    """
    return _replay_pair_feed(spark, data_dir, driving_styles_job)


def stream_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each plate's reads into trips, splitting on gaps of 20 minutes or more."""
    return _replay_sightings(spark, data_dir, vehicles.trips_job)


def stream_speeding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages with an average speed above 130 km/h."""
    segments = load_segments(spark, data_dir)
    return _replay_sightings(
        spark, data_dir, vehicles.speeding_alerts_job, segments=segments
    )


def stream_overdue_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment entries with no matching exit within 20 minutes."""
    segments = load_segments(spark, data_dir)
    return _replay_sightings(
        spark, data_dir, vehicles.overdue_vehicles_job, segments=segments
    )


def stream_gate_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late sightings per 10-minute slot, gate and lane."""
    return _replay_sightings(spark, data_dir, gates.gate_flow_job)


def stream_gate_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of 20 minutes or more in each gate's sightings."""
    return _replay_sightings(spark, data_dir, gates.gate_silences_job)


def stream_frequent_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: plate codes that account for more than about 1% of a gate's sightings."""
    return _replay_sightings(spark, data_dir, gates.frequent_plates_job)


def _replay_sighting_feed(
    spark: SparkSession, data_dir: str, job: JobBuilder, **inputs
) -> DataFrame:
    recording = Recording.of_sighting_messages(
        read_table(spark, data_dir, "sighting_messages")
    )
    return replay(recording, job, new_output_path(spark, job.__name__), **inputs)


def _replay_pair_feed(
    spark: SparkSession, data_dir: str, job: JobBuilder, **inputs
) -> DataFrame:
    recording = Recording.of_pair_messages(read_table(spark, data_dir, "pair_messages"))
    return replay(recording, job, new_output_path(spark, job.__name__), **inputs)


def _replay_sightings(
    spark: SparkSession, data_dir: str, job: JobBuilder, **inputs
) -> DataFrame:
    recording = Recording.of_sightings(load_sightings(spark, data_dir))
    return replay(recording, job, new_output_path(spark, job.__name__), **inputs)
