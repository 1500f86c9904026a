"""End-to-end CLI tests, from raw day files to streaming speeds, with hand-computed results."""

import datetime as dt
from pathlib import Path

import pytest

from gantryflow import cli
from gantryflow.schemas import RAW_DAY_RECORD
from gantryflow.sources.tables import read_sightings
from tests.builders import (
    DAY_S,
    ROAD,
    at,
    make_trip_sightings,
    write_lines,
    write_tables,
)
from tests.compare import collect_sorted_tuples

START = dt.datetime(2016, 2, 1)

# The sample day: four vehicles on the built-in segments, a second apart, 30 seconds between gates.
ROUTES = {
    11: (25, 20, 2, 16),
    12: (27, 9, 26, 10),
    13: (2, 16, 4, 21),
    14: (2, 16, 4, 21),
}
LAST_SPEEDS = {11: 1692, 12: 720, 13: 3084, 14: 3084}
MEAN_SPEEDS = {11: 1824, 12: 1276, 13: 2152, 14: 2152}
PLATES_BY_ENTRY_GATE = {2: 1, 26: 1, 4: 2}
PRESENCE_IN_ONE_BATCH = {
    2: -3,
    4: -2,
    9: -1,
    10: 1,
    12: 1,
    16: -1,
    20: 1,
    25: -1,
    26: -1,
    27: -1,
}
PRESENCE_ROW_BY_ROW = {
    2: 0,
    4: 0,
    9: 0,
    10: 1,
    12: 1,
    16: 1,
    20: 2,
    25: 0,
    26: 0,
    27: 0,
}


def run(command: str, *arguments: str, **options: object) -> None:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    cli.main([command, *arguments, *flags])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the sample as raw files, cleaned files, a sighting feed and a pair feed."""
    folder = tmp_path_factory.mktemp("sample")
    lines = [
        f"{plate};{gate};1.0;{START + dt.timedelta(seconds=30 * gate_index + vehicle_index)};T"
        for vehicle_index, (plate, gates) in enumerate(ROUTES.items())
        for gate_index, gate in enumerate(gates)
    ]
    write_lines(folder / "raw" / "1.02.2016.csv", RAW_DAY_RECORD.header, *lines)
    run("clean-days", raw_folder=folder / "raw", output=folder)
    run(
        "replay-days",
        day_folder=folder / "cleaned",
        new_start=START,
        output=folder / "sightings",
    )
    feeds = {"source": folder / "sightings", "output": folder / "pairs"}
    run(
        "stream-pairs",
        "--once",
        **feeds,
        progress=folder / "progress",
        segments="built-in",
    )
    return folder


@pytest.fixture
def locations(tmp_path) -> dict[str, str]:
    return {name: str(tmp_path / name) for name in ("output", "progress")}


def test_day_reports(spark, folder, tmp_path):
    def read_report(name: str, *columns: str) -> dict:
        return dict(
            collect_sorted_tuples(spark.read.parquet(str(tmp_path / name)), *columns)
        )

    run(
        "report-days",
        day_folder=folder / "cleaned",
        segments="built-in",
        output=tmp_path,
    )
    assert read_report("last_speed", "plate", "speed_kmh") == pytest.approx(LAST_SPEEDS)
    assert read_report("mean_speed", "plate", "mean_speed_kmh") == pytest.approx(
        MEAN_SPEEDS
    )
    assert read_report("segment_plates", "entry_gate", "plates") == PLATES_BY_ENTRY_GATE


def test_stream_latest_speed(spark, folder, locations):
    run("stream-latest-speed", "--once", source=folder / "pairs", **locations)
    published = spark.read.parquet(locations["output"])
    assert dict(collect_sorted_tuples(published, "plate", "speed_kmh")) == LAST_SPEEDS


def test_stream_presence_in_a_single_batch(spark, folder, locations):
    run("stream-presence", "--once", source=folder / "pairs", **locations)
    presence_totals = collect_sorted_tuples(
        spark.read.parquet(locations["output"]), "entry_gate", "presence"
    )
    assert presence_totals == sorted(2 * list(PRESENCE_IN_ONE_BATCH.items()))


def test_chain_presence_counts_row_by_row(spark, folder, locations, tmp_path):
    inputs = {"source": folder / "sightings", "segments": "built-in"}
    for stage in (1, 2):
        run("chain-presence", "--once", stage=stage, **inputs, **locations)
    run(
        "export-table", table=f"{locations['output']}/table", output=tmp_path / "export"
    )
    presence_totals = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "export")), "entry_gate", "presence"
    )
    assert presence_totals == sorted(2 * list(PRESENCE_ROW_BY_ROW.items()))


def test_resuming_an_output_requires_its_original_checkpoint(
    spark, folder, locations, tmp_path
):
    for _ in range(2):
        run("stream-decode", "--once", source=folder / "sightings", **locations)
    assert spark.read.parquet(locations["output"]).count() == 16

    locations["progress"] = tmp_path / "other-progress"
    with pytest.raises(FileExistsError, match="no job to resume"):
        run("stream-decode", "--once", source=folder / "sightings", **locations)


def test_closing_a_feed_flushes_pending_trips(spark, folder, locations):
    run(
        "stream-trips",
        source=folder / "sightings",
        close_at="2016-02-01T00:02:00",
        **locations,
    )
    trips = spark.read.parquet(locations["output"])
    expected = [(plate, gates[0], gates[-1]) for plate, gates in ROUTES.items()]
    assert (
        collect_sorted_tuples(trips, "plate", "origin_gate", "destination_gate")
        == expected
    )


def test_archive_is_readable_as_a_sightings_table(folder, locations, capsys):
    run("stream-archive", "--once", source=folder / "sightings", **locations)
    run("plate-trace", sightings=f"{locations['output']}/sightings", plate=12)
    assert capsys.readouterr().out.count("|   12|") == len(ROUTES[12])


def test_compacts_and_queries_a_date_range(spark, small_dir, tmp_path):
    source_path = f"{small_dir}/sightings.parquet"
    table_path = f"{tmp_path}/sightings.parquet"
    first_day = dt.date(2024, 3, 4)
    last_day = dt.date(2024, 3, 5)
    run(
        "compact",
        sightings=source_path,
        table=table_path,
        first_day=first_day,
        last_day=last_day,
    )
    run("query", "sightings_time_order", data_dir=tmp_path, output=tmp_path / "ordered")

    def get_source_rows(*days: dt.date) -> list[tuple]:
        rows = collect_sorted_tuples(spark.read.parquet(source_path))
        return [row for row in rows if row[3] is not None and row[3].date() in days]

    ordered = spark.read.parquet(str(tmp_path / "ordered"))
    assert collect_sorted_tuples(ordered.drop("row_no")) == get_source_rows(
        first_day, last_day
    )

    Path(table_path, f"seen_day={first_day}", "damaged.parquet").write_text(
        "made up: not Parquet"
    )
    assert collect_sorted_tuples(
        read_sightings(spark, table_path, first_day=last_day)
    ) == get_source_rows(last_day)


def test_single_day_offences_match_a_full_run(spark, tmp_path):
    normal_traffic = [
        row
        for n in range(100)
        for row in make_trip_sightings(100 + n, 3000 * n, (1, 2, 3))
    ]
    clock_skewed = [
        row
        for n in range(60)
        for row in make_trip_sightings(200 + n, DAY_S + n, (2, 3), 200)
    ]
    across_midnight = make_trip_sightings(7, DAY_S - 100, (1, 2), 200)
    write_tables(
        tmp_path,
        sightings=normal_traffic + clock_skewed + across_midnight,
        segments=ROAD,
    )
    inputs = {name: tmp_path / f"{name}.parquet" for name in ("sightings", "segments")}

    day = at(DAY_S).date()
    run("offences", **inputs, output=tmp_path / "all")
    run("offences", **inputs, output=tmp_path / "one", first_day=day, last_day=day)
    full_run, single_day = (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/{n}"))
        for n in ("all", "one")
    )
    assert single_day == full_run == [(7, day, 1, 180.0, 171.0, at(DAY_S + 100), 1, 2)]


def test_gate_lanes_filters_by_gate(spark, tmp_path):
    write_tables(tmp_path, sightings=make_trip_sightings(7, 0, (1, 2, 3)))
    run(
        "gate-lanes",
        sightings=tmp_path / "sightings.parquet",
        gate=2,
        output=tmp_path / "lanes",
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/lanes")) == [
        (2, 1.0, at(300), 7, "T", 1, 1.0)
    ]


def test_commands_preserve_active_session_config(spark, folder):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"


@pytest.mark.parametrize("command", [*cli.BATCH_COMMANDS, *cli.STREAM_COMMANDS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(command, "--help")
    assert f"usage: gantryflow {command}" in capsys.readouterr().out
