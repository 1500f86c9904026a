"""Test live streaming jobs: micro-batch output, late data, restarts and crash recovery."""

import datetime as dt
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from gantryflow import schemas
from gantryflow.operators.passages import passages
from gantryflow.sources.tables import read_table
from gantryflow.streaming import (
    gates,
    reception,
    vehicles,
)
from gantryflow.streaming.job import Stage
from gantryflow.streaming.replay import Recording, replay
from tests.builders import (
    DAY_S,
    LiveFeed,
    at,
    make_trip_sightings,
    make_sighting,
    make_sighting_payload,
)
from tests.compare import collect_sorted_tuples


@pytest.fixture
def feed(tmp_path) -> LiveFeed:
    return LiveFeed(tmp_path)


def read_published_messages(spark, feed_dir: str) -> list[tuple]:
    """Return the batch key and payload text of every message in a feed."""
    return collect_sorted_tuples(
        spark.read.parquet(feed_dir).select("batch_key", col("payload").cast("string"))
    )


def crash_before_commit(stage: Stage) -> None:
    """Run the next batch and fail after writing its output but before the checkpoint commit."""

    def write_and_crash(batch_df, batch_id: int) -> None:
        stage.write_batch(batch_df, batch_id)
        raise RuntimeError("planned crash")

    with pytest.raises(StreamingQueryException, match="planned crash"):
        replace(stage, write_batch=write_and_crash).drain()


def delete_last_commit(stage: Stage) -> None:
    """Delete the last checkpoint commit so Spark reruns that batch, simulating a crash."""
    commits_dir = Path(stage.progress, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_watermark_evicts_dedup_state(spark, feed):
    job = reception.dedup_job(spark, *feed.locations)
    for hour in range(4):
        feed.send(
            *[make_sighting_payload(plate, 1, hour * 3600) for plate in (7, 7, 8)]
        )
        job.drain()
    assert collect_sorted_tuples(job.result(), "msg_id") == [
        (n,) for n in (1, 3, 4, 6, 7, 9, 10, 12)
    ]

    state_df = spark.read.format("statestore").load(f"{feed.progress}/checkpoint")
    assert set(collect_sorted_tuples(state_df, "key.seen_at")) == {
        (at(2 * 3600),),
        (at(3 * 3600),),
    }


def test_screening_prevents_future_timestamp_from_advancing_watermark(
    spark, tables, feed, tmp_path
):
    screen_job = reception.screen_job(
        spark, *feed.locations, tables.segments(), f"{tmp_path}/rejected"
    )
    dedup_job = reception.dedup_job(
        spark, feed.output, f"{tmp_path}/firsts", f"{tmp_path}/dedup"
    )
    for second in (0, 1000 * DAY_S, 60, 120):
        feed.send(make_sighting_payload(7, 1, second))
        assert screen_job.drain() + dedup_job.drain() == 0
    assert collect_sorted_tuples(screen_job.result(), "msg_id", "reason") == [
        (2, "future")
    ]
    assert collect_sorted_tuples(dedup_job.result(), "msg_id") == [(1,), (3,), (4,)]


def test_max_files_per_trigger_splits_backlog_into_batches(spark, feed):
    for plate in range(3):
        feed.send(make_sighting_payload(plate, 1, 0))
    source = f"{feed.source}?maxFilesPerTrigger=2"
    reception.decode_job(spark, source, feed.output, feed.progress).drain()
    assert collect_sorted_tuples(spark.read.parquet(feed.output), "batch") == [
        (0,),
        (0,),
        (1,),
    ]


def test_archive_writes_each_message_exactly_once_after_crash(spark, feed):
    job = reception.archive_job(spark, *feed.locations)
    # The last two payloads are synthetic malformed records.
    feed.send(
        make_sighting_payload(7, 1, 0),
        make_sighting_payload(7, 1, DAY_S),
        b"\xff",
        "7,1,1.0,noon,T",
    )
    crash_before_commit(job.stages[0])
    feed.send(make_sighting_payload(7, 1, 0))
    job.drain()

    assert collect_sorted_tuples(job.result(), "msg_id", "batch") == [
        (1, 0),
        (2, 0),
        (5, 1),
    ]
    partitions = sorted(path.name for path in Path(feed.output, "sightings").iterdir())
    assert partitions == ["seen_day=2024-03-04", "seen_day=2024-03-05"]
    no_timestamp_df = spark.read.parquet(f"{feed.output}/untimed")
    assert collect_sorted_tuples(no_timestamp_df, "msg_id", "payload") == [
        (3, b"\xff"),
        (4, b"7,1,1.0,noon,T"),
    ]


def test_dropped_row_count_is_not_limited_to_recent_progress(spark, configure, feed):
    configure("spark.sql.streaming.numRecentProgressUpdates", "2")
    for plate, second in enumerate((9000, 9001, 0, 0, 9002, 9003, 9004)):
        feed.send(make_sighting_payload(plate, 1, second))
        time.sleep(0.01)
    source = f"{feed.source}?maxFilesPerTrigger=1"
    assert reception.dedup_job(spark, source, feed.output, feed.progress).drain() == 2


@pytest.mark.parametrize(
    ("listed_only", "reasons"), [(False, []), (True, [("unknown_gate",)])]
)
def test_screening_rejects_unknown_gates_only_when_configured(
    spark, tables, feed, listed_only, reasons
):
    feed.send(make_sighting_payload(7, 99, 0))
    job_args = tables.segments(), f"{feed.output}-rejected"
    job = reception.screen_job(
        spark, *feed.locations, *job_args, listed_gates_only=listed_only
    )
    job.drain()
    assert collect_sorted_tuples(job.result(), "reason") == reasons


def test_trip_state_survives_restart_and_closes_on_timeout(spark, feed):
    def run_job(*rows: tuple) -> list[tuple]:
        feed.send_sightings(*rows)
        job = vehicles.trips_job(spark, *feed.locations)
        job.drain()
        return collect_sorted_tuples(job.result())

    assert run_job(*make_trip_sightings(7, 0, (1, 2))) == []
    later_rows = (
        make_sighting(7, 2, 300),
        make_sighting(7, 3, 1499),
        make_sighting(8, 1, 9000),
    )
    assert run_job(*later_rows) == [(7, at(0), at(1499), 1, 3, 3)]


def test_late_intermediate_sighting_suppresses_speeding_alert(spark, tables, feed):
    job = vehicles.speeding_alerts_job(spark, *feed.locations, tables.segments())
    feed.send(
        make_sighting_payload(7, 1, 0),
        make_sighting_payload(8, 1, 0),
        make_sighting_payload(8, 2, 200),
    )
    job.drain()
    late_payload = make_sighting_payload(8, 99, 100)
    feed.send(
        make_sighting_payload(7, 2, 200),
        late_payload,
        make_sighting_payload(9, 1, 9000),
    )
    job.drain()
    assert collect_sorted_tuples(job.result()) == [
        (7, 1, 2, at(0), at(200), 200, 180.0)
    ]


def test_overdue_vehicle_is_reported_once(spark, tables, feed):
    job = vehicles.overdue_vehicles_job(
        spark, *feed.locations, tables.segments([(1, 2, 10.0)])
    )
    feed.send_sightings(make_sighting(7, 1, 0), make_sighting(8, 1, 0))
    job.drain()
    feed.send_sightings(make_sighting(8, 2, 1199), make_sighting(9, 1, 9000))
    job.drain()
    assert collect_sorted_tuples(job.result()) == [(7, 1, 2, at(0), at(1200))]
    job.close(at(9000))
    assert collect_sorted_tuples(job.result()) == [(7, 1, 2, at(0), at(1200))]


def test_gate_silence_is_reported_while_open_and_corrected_by_late_data(spark, feed):
    job = gates.gate_silences_job(spark, *feed.locations)

    def process_batch(*rows: tuple) -> list[tuple]:
        feed.send_sightings(*rows)
        job.drain()
        return collect_sorted_tuples(job.result())

    assert process_batch(make_sighting(None, 1, 0), make_sighting(7, 2, 1500)) == [
        (1, at(0), None, 1500)
    ]
    assert process_batch(make_sighting(7, 1, 2000)) == [(1, at(0), at(2000), 2000)]
    assert process_batch(make_sighting(8, 1, 1000)) == []


def test_late_rows_are_counted_and_written_to_side_output(spark, feed):
    job = gates.gate_flow_job(spark, *feed.locations)
    feed.send_sightings(
        make_sighting(7, 1, 0, received=1200), make_sighting(8, 1, 0, received=1200.001)
    )
    crash_before_commit(job.stages[0])
    feed.send_sightings(make_sighting(9, 1, 0, received=DAY_S))
    job.drain()
    assert collect_sorted_tuples(job.result()) == [(at(0), 1, 1.0, 1, 2)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{feed.output}/late"), "plate"
    ) == [(8,), (9,)]


def test_running_job_prints_to_console(spark, feed, capsys):
    (query,) = reception.decode_job(
        spark, feed.source, "console", feed.progress
    ).start()
    try:
        feed.send(make_sighting_payload(123456, 1, 0), None)
        query.processAllAvailable()
    finally:
        query.stop()
    stdout = capsys.readouterr().out
    assert "Batch 0: 2 rows" in stdout
    assert "123456" in stdout


@pytest.mark.parametrize("reset_to", [dt.datetime(1970, 1, 1), dt.datetime(1900, 1, 1)])
def test_replay_preserves_rows_after_clock_reset(tables, tmp_path, reset_to):
    messages = [
        (1, f"7,1,1.0,{reset_to},T", at(0)),
        (2, make_sighting_payload(7, 2, 60), at(60)),
    ]
    recording = Recording.of_sighting_messages(
        tables.of(schemas.MESSAGES_SCHEMA, messages)
    )

    with pytest.warns(UserWarning, match="hardly bounds the state"):
        deduplicated_df = replay(
            recording, reception.dedup_job, str(tmp_path / "firsts")
        )
        trips_df = replay(recording, vehicles.trips_job, str(tmp_path / "trips"))
    assert collect_sorted_tuples(deduplicated_df, "msg_id", "seen_at") == [
        (1, reset_to),
        (2, at(60)),
    ]
    assert collect_sorted_tuples(trips_df, "started_at", "origin_gate") == [
        (reset_to, 1),
        (at(60), 2),
    ]
