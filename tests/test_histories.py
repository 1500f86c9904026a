"""Test passage history restatement after segment changes, and retention of archived plates."""

from pathlib import Path

import pytest

from gantryflow.jobs import retention
from gantryflow.jobs.passage_history import PassageHistory
from gantryflow.operators.passages import passages
from gantryflow.sources import filesystem
from tests.builders import DAY_S, at, make_trip_sightings, make_sighting
from tests.compare import collect_sorted_tuples

OLD_SEGMENTS = [(1, 2, 10.0), (2, 3, 10.0), (3, 4, 10.0)]
NEW_SEGMENTS = [(1, 2, 5.0), (2, 9, 20.0), (3, 4, 10.0)]


@pytest.fixture
def sightings(tables):
    return tables.sightings(
        make_trip_sightings(7, 0, (1, 2, 3, 4), 400)
        + make_trip_sightings(8, 0, (2, 9), 400)
    )


def assert_matches_full_rebuild(history: PassageHistory, sightings, segments) -> None:
    stored_df = history.table.read()
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(
        passages(sightings, segments), *stored_df.columns
    )


def test_restate_applies_updates_deletes_and_inserts_idempotently(
    spark, tables, sightings, tmp_path
):
    history = PassageHistory(spark, str(tmp_path))
    assert history.restate(sightings, tables.segments(OLD_SEGMENTS)).isEmpty()
    assert collect_sorted_tuples(
        history.restate(sightings, tables.segments(NEW_SEGMENTS))
    ) == [
        (7, 1, 2, at(0), 400, "updated", 90.0, 45.0),
        (7, 2, 3, at(400), 400, "deleted", 90.0, None),
        (8, 2, 9, at(0), 400, "inserted", None, 180.0),
    ]
    assert history.restate(sightings, tables.segments(NEW_SEGMENTS)).isEmpty()
    assert history.table.last_version() == 1
    assert_matches_full_rebuild(history, sightings, tables.segments(NEW_SEGMENTS))


@pytest.mark.parametrize(
    "crash_at", [None, "archive/day=2024-03-06", "counts/day=", "_expired"]
)
def test_retention_counts_each_row_once(spark, tables, tmp_path, monkeypatch, crash_at):
    archive_dir = f"{tmp_path}/archive"
    counts_dir = f"{tmp_path}/counts"
    original_rename = filesystem.rename

    def run_retention(rows: list[tuple]) -> list[tuple]:
        return collect_sorted_tuples(
            retention.archive_sightings(
                tables.sightings(rows), archive_dir, counts_dir, 2
            )
        )

    def rename_then_maybe_crash(session, source: str, target: str) -> None:
        original_rename(session, source, target)
        if crash_at in target:
            raise RuntimeError("planned crash")

    initial_rows = [make_sighting(day, 1, day * DAY_S) for day in range(4)]
    if crash_at:
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="planned crash"
        ):
            patch.setattr(filesystem, "rename", rename_then_maybe_crash)
            run_retention(initial_rows)
    all_rows = [*initial_rows, make_sighting(9, 1, 5, received=4 * DAY_S)]
    expected = [(at(0), 1, 0, 0, 2), *[(at(day * DAY_S), 1, 0, 0, 1) for day in (1, 2)]]
    assert (
        run_retention(all_rows)
        == run_retention(all_rows)
        == [*expected, (at(3 * DAY_S), 1, 1, 1, 0)]
    )

    files = [str(path) for path in Path(archive_dir).rglob("*.parquet")]
    assert collect_sorted_tuples(spark.read.parquet(*files), "plate") == [(3,)]
    assert "plate" not in spark.read.parquet(counts_dir).columns
