"""Test chaining jobs through feeds: ordering, input rates and supported source and sink types."""

import inspect
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from gantryflow import cli
from gantryflow.jobs.day_files import replay_day_files
from gantryflow.operators.passages import passages
from gantryflow.sources.feeds import open_feed
from gantryflow.streaming import reception, vehicles
from tests.builders import LiveFeed, at, make_trip_sightings, make_sighting_payload
from tests.compare import collect_sorted_tuples

TOPIC = "kafka://broker.invalid:1/topic"
ONE_FILE_PER_TRIGGER = "?maxFilesPerTrigger=1"
TABLE_OUTPUT_JOBS = {
    *("stream-archive", "stream-pair-table", "stream-segment-speeds", "stream-styles"),
    *(
        "stream-positions",
        "stream-gate-flow",
        "stream-silences",
        "stream-frequent-plates",
    ),
    *("chain-speed", "chain-presence", "chain-plate-features"),
}


@pytest.fixture
def sent(monkeypatch) -> list[list[tuple]]:
    """Mock Spark's Kafka sink and capture the rows of each write."""
    writes = []
    original_format = DataFrameWriter.format

    def mock_format(writer: DataFrameWriter, source: str) -> DataFrameWriter:
        if source == "kafka":
            writer.save = lambda: writes.append(collect_sorted_tuples(writer._df))
        return original_format(writer, source)

    monkeypatch.setattr(DataFrameWriter, "format", mock_format)
    return writes


@pytest.mark.parametrize("output", ["console", TOPIC])
@pytest.mark.parametrize("command", cli.STREAM_COMMANDS)
def test_only_table_output_jobs_reject_console_and_kafka_sinks(
    spark, tables, tmp_path, command, output
):
    build_job = cli.STREAM_COMMANDS[command]
    segments = tables.segments()
    available_args = {
        name: str(tmp_path / name) for name in ("source", "progress", "rejected")
    }
    available_args |= {"spark": spark, "output": output, "segments": segments}
    parameters = inspect.signature(build_job).parameters
    if "passages" in parameters:
        available_args["passages"] = passages(tables.sightings([]), segments)
    arguments = {
        name: value for name, value in available_args.items() if name in parameters
    }
    if command in TABLE_OUTPUT_JOBS:
        with pytest.raises(ValueError, match="must be a folder"):
            build_job(**arguments)
    else:
        assert build_job(**arguments).stages


def test_publishes_alerts_to_kafka_as_json(spark, tables, tmp_path, sent):
    feed = LiveFeed(tmp_path)
    feed.send_sightings(*make_trip_sightings(7, 0, (1, 2), 200))
    segments = tables.segments([(1, 2, 10.0)])
    vehicles.speeding_alerts_job(
        spark, feed.source, TOPIC, feed.progress, segments
    ).close(at(200))
    (alert,) = [json.loads(value) for write in sent for _, value in write]
    assert (alert["plate"], alert["exited_at"]) == (7, "2024-03-04T00:03:20.000Z")


def test_publishes_a_long_batch_to_kafka_in_ten_minute_chunks(spark, tables, sent):
    rows = [(str(second), at(second)) for second in (9000, 1, 600, 599)]
    open_feed(spark, TOPIC).publish(
        tables.of("payload string, time timestamp", rows), 4, ["time"]
    )
    assert sent == [[("4", b"1"), ("4", b"599")], [("4", b"600")], [("4", b"9000")]]


def test_job_runs_with_kafka_source_and_sink(
    spark, tables, tmp_path, monkeypatch, sent
):
    feed = LiveFeed(tmp_path)
    original_format = DataStreamReader.format
    feed.send(
        make_sighting_payload(7, 1, 0),
        make_sighting_payload(7, 1, 0),
        make_sighting_payload(8, 1, 5),
    )
    kafka_records = (
        open_feed(spark, feed.source)
        .stream()
        .select(
            lit(0).alias("partition"),
            col("msg_id").alias("offset"),
            col("payload").alias("value"),
            col("received_at").alias("timestamp"),
        )
    )

    def mock_format(reader: DataStreamReader, source: str) -> DataStreamReader:
        if source == "kafka":
            reader.load = lambda: kafka_records
        return original_format(reader, source)

    monkeypatch.setattr(DataStreamReader, "format", mock_format)
    reception.dedup_job(spark, TOPIC, TOPIC, feed.progress).drain()
    assert sent == [
        [
            ("0", make_sighting_payload(*read).encode())
            for read in [(7, 1, 0), (8, 1, 5)]
        ]
    ]
