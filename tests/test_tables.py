"""Test stored tables, feeds and the batch jobs that maintain them."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from gantryflow import schemas
from gantryflow.jobs.hourly_totals import merge_hourly_totals
from gantryflow.jobs.quarantine import quarantine_messages
from gantryflow.jobs.segment_table import merge_segment_sheet
from gantryflow.operators.passages import passages
from gantryflow.plans import ingest_sql
from gantryflow.plans.inputs import load_segments, load_sightings
from gantryflow.sources import feeds, scratch
from gantryflow.sources.batch_folder import BatchFolder
from gantryflow.sources.tables import read_segments
from tests.builders import (
    at,
    make_trip_sightings,
    make_sighting,
    make_sighting_payload,
    write_lines,
)
from tests.compare import assert_matches_sql, collect_sorted_tuples

KEY_VALUE_SCHEMA = "key bigint, value bigint"


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path))
    failing_df = spark.range(8).filter(assert_true(col("id") < 7).isNull())
    with pytest.raises(PySparkException):
        folder.append(failing_df, 0)
    assert folder.batches() == []

    folder.append(spark.range(2), 0)
    folder.append(spark.range(5), 0)
    assert collect_sorted_tuples(folder.read("id bigint")) == [(0, 0), (1, 0)]


def test_workspace_deletes_only_its_own_tables(spark):
    def is_stored(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    external_df = scratch.materialize(spark.range(3), "foreign")
    with scratch.ScratchWorkspace(spark) as workspace:
        released_df = workspace.store(external_df, "early")
        retained_df = workspace.store(external_df, "late")
        workspace.release(released_df, external_df)
        assert list(map(is_stored, (external_df, released_df, retained_df))) == [
            True,
            False,
            True,
        ]
    assert list(map(is_stored, (external_df, retained_df))) == [True, False]


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(uri.startswith(shared_dir.as_uri()) for uri in files)


def test_missing_shared_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_kafka_uri_is_parsed_into_brokers_topic_and_options(spark):
    feed = feeds.open_feed(
        spark, "kafka://a.invalid:1,b.invalid:1/pairs?startingOffsets=latest"
    )
    assert feed.reader_options() == {
        "kafka.bootstrap.servers": "a.invalid:1,b.invalid:1",
        "subscribe": "pairs",
        "startingOffsets": "latest",
    }
    assert feed.writer_options()["topic"] == "pairs"
    with pytest.raises(ValueError, match="topic"):
        feeds.open_feed(spark, "kafka://a.invalid:1")


def test_kafka_rows_are_keyed_by_batch_and_read_in_offset_order(tables):
    sent_df = feeds.to_kafka_rows(tables.of("payload string", [("7,1",), (None,)]), 3)
    assert collect_sorted_tuples(sent_df) == [("3", b"7,1")]

    received_df = tables.of(
        "partition bigint, offset bigint, value binary, timestamp timestamp",
        [(1, 2**33, b"c", at(0)), (1, 5, b"b", at(0)), (0, 5, b"a", at(0))],
    )
    msg_ids, payloads, _ = zip(
        *collect_sorted_tuples(feeds.from_kafka_rows(received_df)), strict=True
    )
    assert payloads == (b"a", b"b", b"c")
    assert len(set(msg_ids)) == 3


def test_each_message_is_either_accepted_or_rejected(tables, tmp_path):
    # All payloads except the first are synthetic invalid records.
    payloads = [
        make_sighting_payload(7, 1, 0),
        None,
        "",
        b"\xff",
        "7,1",
        make_sighting_payload(7, 99, 0),
    ]
    messages_df = tables.of(
        schemas.MESSAGES_SCHEMA,
        [(n, payload, at(1)) for n, payload in enumerate(payloads)],
    )

    accepted_df, rejected_df, counts_df = quarantine_messages(
        messages_df, tables.segments(), str(tmp_path)
    )
    assert collect_sorted_tuples(accepted_df) == [(0, *make_sighting(7, 1, 0))]
    assert (
        collect_sorted_tuples(rejected_df, "msg_id", "payload")
        == collect_sorted_tuples(messages_df, "msg_id", "payload")[1:]
    )
    assert dict(collect_sorted_tuples(counts_df)) == {
        "empty": 2,
        "encoding": 1,
        "field_count": 1,
        "unknown_gate": 1,
    }


def test_segment_sheet_merge_is_idempotent(spark, tables, tmp_path):
    raw_rows = [(1, 2, "9,5"), (1, 2, "about ten"), (7, 7, "1"), (8, 3, " 4.25 ")]
    sheet_df = tables.of(
        schemas.SEGMENT_SHEETS_SCHEMA, [(n, "", *row) for n, row in enumerate(raw_rows)]
    )
    write_lines(
        tmp_path / "road.csv", "entry_gate,exit_gate,length_km", "1,2,10", "2,3,10"
    )

    first_merge = merge_segment_sheet(
        sheet_df, read_segments(spark, f"{tmp_path}/road.csv"), str(tmp_path)
    )
    assert collect_sorted_tuples(first_merge.segments) == [
        (1, 2, 9.5, 0, "updated"),
        (2, 3, 10.0, None, "unchanged"),
        (8, 3, 4.25, 3, "inserted"),
    ]
    assert collect_sorted_tuples(first_merge.rejected, "reason") == [
        ("same_gate",),
        ("unreadable_length",),
    ]
    assert collect_sorted_tuples(
        first_merge.shared_exits, "entry_gate", "exit_gate"
    ) == [(2, 3), (8, 3)]

    second_merge = merge_segment_sheet(
        sheet_df, read_segments(spark, f"{tmp_path}/segments"), str(tmp_path)
    )
    assert collect_sorted_tuples(second_merge.segments) == [
        (*row[:-1], "unchanged") for row in collect_sorted_tuples(first_merge.segments)
    ]


def test_late_data_inserts_updates_and_deletes_hourly_totals(tables, tmp_path):
    def merge_and_collect(rows: list[tuple]) -> list[tuple]:
        totals_df = merge_hourly_totals(
            tables.sightings(rows), tables.segments(), str(tmp_path)
        )
        return collect_sorted_tuples(
            totals_df, "hour_start", "passages", "min_travel_s"
        )

    on_time_rows = [
        *make_trip_sightings(7, 0, (1, 2)),
        *make_trip_sightings(8, 3500, (1, 2)),
        make_sighting(9, 2, 200),
    ]
    on_time_rows.append(make_sighting(6, 2, 7300))
    assert merge_and_collect(on_time_rows) == [(at(0), 1, 300), (at(3600), 1, 300)]

    late_rows = [
        make_sighting(*fields, received=9000)
        for fields in [(9, 1, 0), (8, 99, 3599), (6, 1, 7000)]
    ]
    corrected_totals = [(at(0), 2, 200), (at(7200), 1, 300)]
    assert merge_and_collect(late_rows) == corrected_totals
    assert merge_and_collect(on_time_rows + late_rows) == corrected_totals


def test_late_sighting_reprocesses_only_affected_plate(tables, tmp_path, monkeypatch):
    on_time_rows = [
        row for plate in range(50) for row in make_trip_sightings(plate, plate, (1, 2))
    ]
    merge_hourly_totals(
        tables.sightings(on_time_rows), tables.segments(), str(tmp_path)
    )

    reprocessed_plates = []

    def passages_spy(sightings, segments):
        reprocessed_plates.extend(collect_sorted_tuples(sightings, "plate"))
        return passages(sightings, segments)

    monkeypatch.setattr("gantryflow.jobs.hourly_totals.passages", passages_spy)
    late_df = tables.sightings([make_sighting(7, 99, 100, received=9000)])
    totals_df = merge_hourly_totals(late_df, tables.segments(), str(tmp_path))
    assert collect_sorted_tuples(totals_df, "passages") == [(49,)]
    assert reprocessed_plates == [(7,)] * 3


def test_hourly_totals_are_independent_of_load_boundaries(spark, awkward_dir, tmp_path):
    sightings_df = load_sightings(spark, awkward_dir)
    segments_df = load_segments(spark, awkward_dir)
    totals_df = merge_hourly_totals(sightings_df, segments_df, str(tmp_path), loads=5)
    assert_matches_sql(totals_df, ingest_sql.SEGMENT_TOTALS_MERGE, awkward_dir)
