"""Test that skewed data is spread across partitions without losing rows.

A hot plate and a heavily duplicated sighting each account for a third of the input.
"""

from collections import Counter

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from gantryflow.operators import convoys
from gantryflow.operators.dimensions import broadcast_if_small
from gantryflow.operators.network import match_segments
from gantryflow.operators.numbering import number_rows
from gantryflow.operators.reads import BLOCK_S
from gantryflow.sources.scratch import materialize
from tests.builders import DAY_S, make_trip_sightings, make_sighting, write_tables
from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.named import QUERIES, get_reference_sql

ONE_THIRD_ROW_COUNT = 12_000
RING_SEGMENTS = [(1, 2, 2.0), (2, 3, 2.0), (3, 1, 2.0)]


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    hot_plate_rows = make_trip_sightings(
        777, 0, [1, 2, 3] * (ONE_THIRD_ROW_COUNT // 3), each_s=70
    )
    duplicate_rows = [make_sighting(778, 2, DAY_S)] * ONE_THIRD_ROW_COUNT
    regular_rows = [
        row
        for n in range(ONE_THIRD_ROW_COUNT // 3)
        for row in make_trip_sightings(1000 + n, 200 * n, (1, 2, 3), 65)
    ]
    rows = hot_plate_rows + duplicate_rows + regular_rows
    return write_tables(
        tmp_path_factory.mktemp("skewed"), sightings=rows, segments=RING_SEGMENTS
    )


@pytest.mark.parametrize(
    "name",
    ["pairs_strict", "pairs_windowed", "plate_timelines", "double_reads_collapse"],
)
def test_hot_plate_is_spread_across_partitions(spark, configure, skewed_dir, name):
    configure("spark.sql.shuffle.partitions", "24")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = QUERIES[name](spark, skewed_dir)
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            result_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


@pytest.mark.parametrize(
    "name",
    [
        "pairs_strict",
        "plate_timelines",
        "sightings_time_order",
        "origin_destination_matrix",
        "route_travel_times",
        "gate_miss_rates",
        "watermark_loss_audit",
        "stream_trips",
        "stream_overdue_vehicles",
    ],
)
def test_history_spanning_many_time_blocks_matches_sql(spark, skewed_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, skewed_dir), get_reference_sql(name), skewed_dir
    )


def test_number_rows_spreads_duplicates_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "8")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = spark.range(ONE_THIRD_ROW_COUNT, numPartitions=16).select(
        lit(7).alias("plate")
    )
    numbered_df = number_rows(duplicates_df, ["plate"], "row_no")
    row_numbers, partition_ids = zip(
        *collect_sorted_tuples(numbered_df.select("row_no", spark_partition_id())),
        strict=True,
    )
    assert row_numbers == tuple(range(1, ONE_THIRD_ROW_COUNT + 1))
    assert max(Counter(partition_ids).values()) < ONE_THIRD_ROW_COUNT / 4


def get_max_partition_share(df: DataFrame, weight: Column) -> float:
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            df.groupBy(spark_partition_id()).agg(F.sum(weight))
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_cell_self_join_is_spread_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "24")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    cell_values = {
        "entry_gate": 1,
        "entered": 4,
        "exited": 300,
        "entry_cell": 0,
        "exit_cell": 37,
    }
    passages_df = spark.range(1000).selectExpr("id AS plate", "id AS team")
    passages_df = materialize(
        passages_df.withColumns({k: lit(v) for k, v in cell_values.items()}), "crowd"
    )
    hot_cells_df = convoys._find_hot_cells(passages_df, crowd_size=20)
    matches_df = convoys._find_candidate_matches(
        convoys._mark_deferred_passages(passages_df, hot_cells_df, 0), hot_cells_df
    )
    assert matches_df.count() == 1000 * 999 // 2
    assert get_max_partition_share(matches_df, lit(1)) < 0.2


def test_parked_vehicle_reads_collapse_into_one_crossing(spark, tmp_path):
    repeated_reads = [
        make_sighting(7, 1, second) for second in range(100, 3 * BLOCK_S, 3)
    ]
    crossings_df = QUERIES["double_reads_collapse"](
        spark, write_tables(tmp_path, sightings=repeated_reads)
    )
    assert collect_sorted_tuples(crossings_df, "plate", "copies") == [
        (7, len(repeated_reads))
    ]


@pytest.mark.parametrize(("rows", "broadcast"), [(100, True), (101, False)])
def test_broadcasts_only_tables_within_row_limit(
    spark, configure, capsys, rows, broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.range(1000).join(
        broadcast_if_small(spark.range(rows), max_rows=100), "id"
    ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
