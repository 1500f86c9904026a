"""Test the jobs that read and write folders of day files. The malformed lines are synthetic."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from gantryflow.functions.records import BYTE_ORDER_MARK
from gantryflow.jobs import backfill, day_files, day_import, day_reports
from gantryflow.schemas import DAY_RECORD, RAW_DAY_RECORD
from gantryflow.sources.day_files import read_day_files
from tests.builders import DAY_S, MONDAY, at, write_lines
from tests.compare import collect_sorted_tuples

TUESDAY = MONDAY.date() + dt.timedelta(days=1)


def make_raw_line(plate: int, gate: int, second: int) -> str:
    return f"{plate};{gate};1.0;{at(second)};T"


def make_day_file_line(plate: int, gate: int, second: int) -> str:
    return f"{plate},{gate},1.0,{at(second).time()},T"


def read_cleaned_records(output: Path, day: str) -> list[str]:
    """Return a day's cleaned records in order, asserting that each part file has a header."""
    folder = output / "cleaned" / f"out_file={day}_cleaned.csv"
    parts = [path.read_text().splitlines() for path in sorted(folder.glob("part-*"))]
    assert all(part[0] == DAY_RECORD.header for part in parts)
    return [line for part in parts for line in part[1:]]


@pytest.fixture
def raw(tmp_path) -> Path:
    folder = tmp_path / "raw"
    header = RAW_DAY_RECORD.header
    write_lines(
        folder / "north" / "4.03.2024.csv",
        BYTE_ORDER_MARK + header,
        make_raw_line(7, 2, 400) + "\r",
        make_raw_line(8, 1, DAY_S - 100),
        make_raw_line(9, 1, DAY_S),
        "9;1;1.0;noon;T",
    )
    write_lines(
        folder / "south side" / "04.03.2024.csv", header, make_raw_line(7, 1, 100)
    )
    write_lines(
        folder / "north" / "5.03.2024.csv", header, make_raw_line(8, 2, DAY_S + 200)
    )
    write_lines(folder / "notes.txt", make_raw_line(7, 3, 700))
    return folder


def test_raw_files_are_profiled(spark, raw):
    profile = day_files.profile_day_files(spark, str(raw))
    file_stats = collect_sorted_tuples(
        profile, "file_path", "line_count", "time_filled", "plates", "other_day_lines"
    )
    assert {path.partition("/raw/")[2]: counts for path, *counts in file_stats} == {
        "north/4.03.2024.csv": [4, 3, 3, 1],
        "north/5.03.2024.csv": [1, 1, 1, 0],
        "notes.txt": [1, 1, 1, 0],
        "south side/04.03.2024.csv": [1, 1, 1, 0],
    }


def test_cleaning_merges_sorts_and_quarantines_invalid_lines(spark, raw, tmp_path):
    day_files.clean_day_files(spark, str(raw), str(tmp_path))

    expected_monday = [
        make_day_file_line(7, 1, 100),
        make_day_file_line(7, 2, 400),
        make_day_file_line(8, 1, DAY_S - 100),
    ]
    assert read_cleaned_records(tmp_path, "04.03.2024") == expected_monday
    assert read_cleaned_records(tmp_path, "05.03.2024") == [
        make_day_file_line(8, 2, 200)
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "rejected")), "reason", "line_text"
    ) == [
        ("no_file_day", make_raw_line(7, 3, 700)),
        ("no_time", "9;1;1.0;noon;T"),
        ("other_day", make_raw_line(9, 1, DAY_S)),
    ]


def test_cleaning_rerun_overwrites_only_the_selected_day(spark, raw, tmp_path):
    day_files.clean_day_files(spark, str(raw), str(tmp_path))
    write_lines(raw / "north" / "4.03.2024.csv", make_raw_line(5, 1, 0))
    write_lines(raw / "north" / "5.03.2024.csv", make_raw_line(6, 1, DAY_S))
    day_files.clean_day_files(spark, str(raw), str(tmp_path), last_day=MONDAY.date())

    assert read_cleaned_records(tmp_path, "04.03.2024") == [
        make_day_file_line(5, 1, 0),
        make_day_file_line(7, 1, 100),
    ]
    assert read_cleaned_records(tmp_path, "05.03.2024") == [
        make_day_file_line(8, 2, 200)
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "rejected")), "reason"
    ) == [("no_file_day",)]


def test_sort_is_stable_for_a_file_split_across_partitions(spark, configure, tmp_path):
    rng = random.Random(1)
    reads = [(plate, 1, rng.randrange(20)) for plate in rng.sample(range(10**6), 3000)]
    write_lines(
        tmp_path / "raw" / "4.03.2024.csv", *[make_raw_line(*read) for read in reads]
    )
    configure("spark.sql.files.maxPartitionBytes", "10000")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")

    day_files.clean_day_files(spark, str(tmp_path / "raw"), str(tmp_path))
    sorted_reads = sorted(reads, key=lambda read: read[2])
    assert read_cleaned_records(tmp_path, "04.03.2024") == [
        make_day_file_line(*read) for read in sorted_reads
    ]
    assert len(list(tmp_path.glob("cleaned/*/part-*"))) > 1


def test_files_outside_the_date_range_are_not_opened(spark, raw):
    (raw / "north" / "6.03.2024.csv.gz").write_bytes(b"made up: not a gzip file")
    assert (
        len(
            collect_sorted_tuples(
                read_day_files(spark, str(raw), TUESDAY, TUESDAY), "line_text"
            )
        )
        == 2
    )


def test_replay_publishes_in_event_time_order_and_preserves_gaps(spark, tmp_path):
    day_folder = tmp_path / "days"
    write_lines(
        day_folder / "05.03.2024_cleaned.csv",
        DAY_RECORD.header,
        "8,2,1.00:0:5,T",
        "no clock",
    )
    write_lines(
        day_folder / "04.03.2024_cleaned.csv",
        make_day_file_line(7, 2, 400),
        make_day_file_line(7, 1, 100),
    )

    day_files.replay_day_files(
        spark, str(day_folder), dt.datetime(2030, 1, 1), str(tmp_path / "feed")
    )
    feed = spark.read.parquet(str(tmp_path / "feed"))
    assert collect_sorted_tuples(
        feed.select("msg_id", col("payload").cast("string"))
    ) == [
        (1, "7,1,1.0,2030-01-01 00:00:00,T"),
        (2, "7,2,1.0,2030-01-01 00:05:00,T"),
        (3, "8,2,1.2030-01-01 23:58:25,T"),
    ]


def test_report_rerun_drops_a_day_with_no_remaining_pairs(spark, tables, tmp_path):
    def run_speed_report(**date_range: dt.date) -> list[tuple]:
        job_args = (
            str(tmp_path / "days"),
            tables.segments([(1, 2, 10.0)]),
            str(tmp_path / "out"),
        )
        reports = day_reports.report_day_files(spark, *job_args, **date_range)
        return collect_sorted_tuples(reports["last_speed"], "file_day", "speed_kmh")

    for name in ("04.03.2024_cleaned.csv", "05.03.2024_cleaned.csv"):
        write_lines(
            tmp_path / "days" / name,
            make_day_file_line(7, 1, 0),
            make_day_file_line(7, 2, 400),
        )
    assert run_speed_report() == [(MONDAY.date(), 90.0), (TUESDAY, 90.0)]

    write_lines(
        tmp_path / "days" / "05.03.2024_cleaned.csv", make_day_file_line(7, 1, 0)
    )
    assert run_speed_report(first_day=TUESDAY) == [(MONDAY.date(), 90.0)]


def test_single_day_backfill_pairs_sightings_across_midnight(
    spark, tables, raw, tmp_path
):
    table_path = str(tmp_path / "passages")

    def run_backfill(*date_range: dt.date) -> list[tuple]:
        backfill.backfill_passages(
            spark, str(raw), tables.segments(), table_path, *date_range
        )
        return collect_sorted_tuples(
            spark.read.parquet(table_path), "exit_day", "plate", "travel_s"
        )

    assert run_backfill() == [(MONDAY.date(), 7, 300), (TUESDAY, 8, 300)]
    write_lines(raw / "south side" / "04.03.2024.csv", make_raw_line(7, 1, 0))
    write_lines(raw / "north" / "5.03.2024.csv", make_raw_line(8, 2, DAY_S + 500))
    assert run_backfill(TUESDAY, TUESDAY) == [
        (MONDAY.date(), 7, 300),
        (TUESDAY, 8, 600),
    ]


def test_single_day_replay_starts_from_the_selected_day(spark, tmp_path):
    write_lines(
        tmp_path / "days" / "04.03.2024_cleaned.csv", make_day_file_line(7, 1, 100)
    )
    write_lines(
        tmp_path / "days" / "05.03.2024_cleaned.csv", make_day_file_line(8, 1, 50)
    )
    job_args = f"{tmp_path}/days", MONDAY, f"{tmp_path}/feed"
    replayed = day_files.replay_day_files(spark, *job_args, TUESDAY, TUESDAY)
    assert collect_sorted_tuples(replayed, "payload") == [(f"8,1,1.0,{MONDAY},T",)]


def test_raw_files_with_a_custom_header_are_profiled_and_cleaned(spark, tmp_path):
    header = "Timestamp;note;varco;targa"
    raw_folder = tmp_path / "raw"
    write_lines(
        raw_folder / "4.03.2024.csv", header, f"{at(5)};x;2;7;1.0;surplus", header
    )
    profile = day_files.profile_day_files(spark, str(raw_folder), header)
    assert collect_sorted_tuples(
        profile, "line_count", "plate_filled", "lane_filled"
    ) == [(1, 1, 0)]
    day_files.clean_day_files(spark, str(raw_folder), str(tmp_path), header=header)
    assert read_cleaned_records(tmp_path, "04.03.2024") == ["7,2,,00:00:05,"]


def test_import_handles_mixed_schemas_and_overwrites_per_source_file(spark, tmp_path):
    north = tmp_path / "north"
    south = tmp_path / "south"
    output = f"{tmp_path}/table"
    italian_header = f"{BYTE_ORDER_MARK} Nazione ;TIMESTAMP;x;Varco;targa;plate\r"
    write_lines(
        north / "4.03.2024.csv",
        italian_header,
        " kv;0:0:5;;2;7;8",
        f";{at(DAY_S)}",
        italian_header,
    )
    write_lines(
        south / "04.03.2024.csv", DAY_RECORD.header, make_day_file_line(9, 1, 60)
    )
    write_lines(south / "notes.txt", "gate,seen_at", "3,10:00:00", f"3,{at(9)}")
    fields = ("plate", "gate", "lane", "seen_at", "country")
    south_rows = [(9, 1, 1.0, at(60), "T"), (None, 3, None, at(9), None)]

    first_import = day_import.import_day_files(spark, [str(north), str(south)], output)
    assert collect_sorted_tuples(first_import.sightings, *fields) == [
        (7, 2, None, at(5), " kv"),
        *south_rows,
        (None, None, None, at(DAY_S), None),
    ]
    assert collect_sorted_tuples(first_import.untimed, "line_text") == [
        ("3,10:00:00",),
        (italian_header,),
    ]
    assert collect_sorted_tuples(first_import.unusable_files, "header") == [
        ("gate,seen_at",)
    ]

    write_lines(north / "4.03.2024.csv", RAW_DAY_RECORD.header, make_raw_line(5, 1, 0))
    second_import = day_import.import_day_files(spark, [str(north)], output)
    assert collect_sorted_tuples(second_import.sightings, *fields) == [
        (5, 1, 1.0, at(0), "T"),
        *south_rows,
    ]
    assert collect_sorted_tuples(second_import.untimed, "line_text") == [
        ("3,10:00:00",)
    ]
