"""Test that sketch estimates stay within their stated error bounds."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, when, xxhash64

from gantryflow.jobs.daily_tables import count_plates, store_plate_sketches
from gantryflow.operators import sketches, traffic
from gantryflow.plans import roads
from gantryflow.plans.inputs_sql import PASSAGES_CTE, SEEN_CTE
from gantryflow.streaming.gates import frequent_plates_job
from gantryflow.streaming.replay import Recording, replay
from tests.builders import DAY_S, MONDAY
from tests.compare import to_pandas, sql_to_pandas, collect_sorted_tuples


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate far more plates per gate and day than a sketch holds, plus a few heavy hitters."""
    row_id, gate = col("id"), col("id") % 4
    bucket = pmod(xxhash64(row_id, lit("share")), lit(1000))
    plate = (
        when(bucket < 100, -1)
        .when(bucket < 112, -2)
        .when(bucket < 116, -3)
        .when(bucket < 120, None)
        .otherwise(pmod(xxhash64(row_id), lit(60_000)) + 25_000 * gate)
    )
    seen_at = timestamp_seconds(
        int(MONDAY.replace(tzinfo=dt.UTC).timestamp()) + 2 * row_id
    )
    return spark.range(9 * DAY_S // 2, numPartitions=4).select(
        plate.alias("plate"),
        gate.alias("gate"),
        seen_at.alias("seen_at"),
        seen_at.alias("received_at"),
    )


def assert_close(estimates, exact_values, scales) -> None:
    errors = np.abs(np.subtract(estimates, exact_values))
    scales = np.array(scales)
    assert np.mean(errors <= np.maximum(0.05 * scales, 2)) >= 0.95
    assert np.all(errors <= np.maximum(0.15 * scales, 5))


def test_estimates_distinct_plates_by_day_week_and_date_range(crowd, tmp_path):
    rows = to_pandas(crowd).dropna()
    rows["day"] = rows.seen_at.dt.date

    def count_distinct_plates(gate: int, last_day: dt.date, days: int) -> int:
        in_range = rows.day.between(last_day - dt.timedelta(days=days - 1), last_day)
        return rows[(rows.gate == gate) & in_range].plate.nunique()

    stored_sketches = store_plate_sketches(crowd, str(tmp_path))
    result = to_pandas(
        sketches.estimate_daily_and_weekly_plates(stored_sketches)
    ).set_index(["gate", "seen_day"])
    assert result.sightings.to_dict() == rows.groupby(["gate", "day"]).size().to_dict()
    for column, days in (("day_plates", 1), ("week_plates", 7)):
        exact_counts = [
            count_distinct_plates(gate, day, days) for gate, day in result.index
        ]
        assert min(exact_counts) > 2**sketches.SKETCH_BITS
        assert_close(result[column], exact_counts, exact_counts)

    wednesday = MONDAY.date() + dt.timedelta(days=2)
    range_estimates = to_pandas(
        count_plates(crowd.sparkSession, str(tmp_path), MONDAY.date(), wednesday)
    )
    exact_counts = [
        count_distinct_plates(gate, wednesday, 3) for gate in range_estimates.gate
    ]
    assert_close(range_estimates.plates, exact_counts, exact_counts)


@pytest.mark.parametrize("gates_per_tile", [1, sketches.GATES_PER_TILE])
def test_estimates_gate_overlap(crowd, gates_per_tile):
    plates = to_pandas(crowd).dropna().groupby("gate").plate.agg(set)
    overlap = collect_sorted_tuples(
        sketches.estimate_gate_overlap(crowd, gates_per_tile)
    )
    gate_a, gate_b, union_estimates, intersection_estimates = zip(*overlap, strict=True)
    gate_pairs = list(itertools.combinations(range(4), 2))
    assert list(zip(gate_a, gate_b, strict=True)) == gate_pairs

    union_sizes = [len(plates[a] | plates[b]) for a, b in gate_pairs]
    assert_close(union_estimates, union_sizes, union_sizes)
    assert_close(
        intersection_estimates,
        [len(plates[a] & plates[b]) for a, b in gate_pairs],
        union_sizes,
    )


def test_estimates_are_invariant_to_duplicates_and_partitioning(crowd):
    with_duplicates = crowd.union(crowd.sample(0.4, seed=1)).repartition(7)
    assert collect_sorted_tuples(
        sketches.estimate_gate_overlap(with_duplicates)
    ) == collect_sorted_tuples(sketches.estimate_gate_overlap(crowd))

    def estimate_plates(sightings) -> list[tuple]:
        plates = sketches.estimate_daily_and_weekly_plates(
            sketches.build_daily_sketches(sightings)
        )
        return collect_sorted_tuples(plates.drop("sightings"))

    assert (
        estimate_plates(with_duplicates)
        == estimate_plates(crowd)
        == estimate_plates(crowd.coalesce(1))
    )


def assert_quantiles_within_rank_error(result, passages) -> None:
    daily_travel_times = passages.groupby(
        ["entry_gate", passages.exited_at.dt.date]
    ).travel_s.agg(sorted)
    assert len(result) == len(daily_travel_times)
    for row in result.itertuples():
        times = daily_travel_times[row.entry_gate, row.exit_day]
        assert row.passages == len(times)
        for quantile, estimate in (
            (0.5, row.p50_s),
            (0.85, row.p85_s),
            (0.95, row.p95_s),
        ):
            min_rank = max(math.floor((quantile - 0.01) * len(times)), 1)
            max_rank = min(math.ceil((quantile + 0.01) * len(times)), len(times))
            assert times[min_rank - 1] <= estimate <= times[max_rank - 1]


def test_travel_quantiles_of_recorded_traffic(spark, medium_dir):
    passages = sql_to_pandas(
        f"WITH {SEEN_CTE}, {PASSAGES_CTE} FROM passages", medium_dir
    )
    assert_quantiles_within_rank_error(
        to_pandas(roads.approx_travel_quantiles(spark, medium_dir)), passages
    )


def test_travel_quantiles_of_high_volume_segments(crowd):
    passages = crowd.select(
        col("gate").alias("entry_gate"),
        (col("gate") + 1).alias("exit_gate"),
        col("seen_at").alias("exited_at"),
        (1 + pmod(xxhash64("seen_at"), lit(1199))).alias("travel_s"),
    )
    assert_quantiles_within_rank_error(
        to_pandas(traffic.estimate_travel_quantiles(passages)), to_pandas(passages)
    )


def test_frequent_plates_across_restarts(crowd, tmp_path):
    frequent_plates = replay(
        Recording.of_sightings(crowd), frequent_plates_job, str(tmp_path), 3 * DAY_S
    )
    exact_counts = to_pandas(crowd).dropna().groupby(["gate", "plate"]).size()

    rows = collect_sorted_tuples(frequent_plates)
    assert [row[:2] for row in rows] == list(itertools.product(range(4), (-2, -1)))
    for gate, plate, estimate, total in rows:
        assert total == exact_counts[gate].sum()
        assert abs(estimate - exact_counts[gate, plate]) <= 0.005 * total
