"""Test that expensive stages split into tasks by input size, regardless of shuffle partitions."""

import uuid

import pytest

from gantryflow.operators import gates, pairs
from gantryflow.sources import sizing
from tests.builders import ROAD, make_trip_sightings, make_sighting, write_tables
from tests.compare import to_arrow, assert_matches_sql, collect_sorted_tuples
from tests.named import QUERIES, get_reference_sql


@pytest.fixture(scope="module")
def traffic_dir(tmp_path_factory) -> str:
    rows = [
        row
        for n in range(400)
        for row in make_trip_sightings(n, 500 * (n // 2), (1, 2, 3, 4))
    ]
    return write_tables(
        tmp_path_factory.mktemp("traffic"), sightings=rows, segments=ROAD
    )


@pytest.fixture
def assert_runs_in_small_tasks(spark, configure, monkeypatch, traffic_dir):
    """Check a query's result, and that its scan and a later shuffle each run as multiple tasks."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 4096)
    configure("spark.sql.shuffle.partitions", "1")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4096")

    def check_query(name: str) -> None:
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            rows = to_arrow(QUERIES[name](spark, traffic_dir))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert assert_matches_sql(rows, get_reference_sql(name), traffic_dir) > 0
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        assert sum(stage.numCompletedTasks > 2 for stage in stages if stage) >= 2

    return check_query


def test_limit_task_size_only_lowers_sizes_and_restores_them(spark, configure):
    keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    for key, size in zip(keys, ("2MB", "1g"), strict=True):
        configure(key, size)
    with sizing.limit_task_size(spark.range(10)):
        assert [int(spark.conf.get(key)) for key in keys] == [
            2 << 20,
            sizing.TASK_BYTES,
        ]
    assert [spark.conf.get(key) for key in keys] == ["2MB", "1g"]


@pytest.mark.parametrize(
    ("given", "limit"), [("10MB", 256 << 10), ("1k", 1024), ("-1", -1)]
)
def test_limit_auto_broadcast_only_lowers_thresholds_and_restores_them(
    spark, configure, given, limit
):
    keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    configure(keys[0], given)
    with sizing.limit_auto_broadcast(spark):
        assert [int(spark.conf.get(key)) for key in keys] == [limit, limit]
    assert [spark.conf.get(key, None) for key in keys] == [given, None]


def test_dashboard_rollup_runs_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks("dashboard_rollup")


def test_traffic_cube_aggregates_plates_before_exploding_subtotals(tables, capsys):
    gates.build_traffic_cube(tables.sightings([make_sighting(7, 1, 0)])).explain()
    plan_after_explode, _ = capsys.readouterr().out.split("Generate")
    assert "plate#" not in plan_after_explode


def test_convoy_groups_run_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks("convoy_groups")


def test_double_reads_collapse_runs_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks("double_reads_collapse")


def test_segment_discovery_runs_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks("segment_discovery")


def test_fastest_routes_run_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks("fastest_routes")


def test_daily_pairs_run_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks("pairs_daily")


def test_segment_presence_runs_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks("segment_presence")


def test_colocated_pairs_match_default_and_deduplicate_without_shuffle(tables, capsys):
    seconds = (-601, -0.5, 0, 0, 599.5, 600, 1300, 5000)
    rows = [make_sighting(7, gate, second) for gate in (1, 2, 99) for second in seconds]
    matched_df = pairs.match_valid_sightings(
        tables.sightings(rows), tables.segments(), keep_unmatched=True
    )
    colocated_df = pairs.windowed_pairs(matched_df, together=True)
    assert collect_sorted_tuples(colocated_df) == collect_sorted_tuples(
        pairs.windowed_pairs(matched_df)
    )

    pairs.deduplicate_pairs(colocated_df).explain()
    assert "Exchange" not in capsys.readouterr().out.split("Generate")[0]
