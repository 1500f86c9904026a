"""Test exact named queries against their reference SQL on recorded, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.compare import to_arrow, assert_matches_sql, arrow_to_sorted_tuples
from tests.named import QUERIES, get_reference_sql

EXACT_QUERIES = [name for name in QUERIES if get_reference_sql(name)]
APPROXIMATE_QUERIES = [name for name in QUERIES if name not in EXACT_QUERIES]
SLOW_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")

pytestmark = pytest.mark.filterwarnings("ignore:losing nothing takes a lateness limit")


class QueryRun(NamedTuple):
    data_dir: str
    rows: pa.Table


def assert_no_slow_operators(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in SLOW_OPERATORS), plan


@pytest.fixture(scope="module")
def runs(
    spark, request, small_dir
) -> Iterator[dict[tuple[str, str], Future[QueryRun]]]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle.

    While any query is running on recorded traffic, every DataFrame write is also checked for
    slow operators.
    """
    dataframe_cls = type(spark.range(0))
    monitored_queries = set()
    original_write = dataframe_cls.write

    def checked_write(df: DataFrame):
        if monitored_queries:
            assert_no_slow_operators(df)
        return original_write.fget(df)

    def run_query(name: str, data_dir: str) -> QueryRun:
        if data_dir == small_dir:
            monitored_queries.add(name)
        try:
            result_df = QUERIES[name](spark.newSession(), data_dir)
        finally:
            monitored_queries.discard(name)
        assert_no_slow_operators(result_df)
        return QueryRun(data_dir, to_arrow(result_df))

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(checked_write))
        yield {
            (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
            for name, data in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(runs, name, data) -> QueryRun:
    return runs[name, data].result()


@pytest.mark.parametrize("data", ["small_dir"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_recorded_traffic(run, name):
    assert_matches_sql(run.rows, get_reference_sql(name), run.data_dir)


@pytest.mark.parametrize("data", ["awkward_dir"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_edge_cases(run, name):
    assert assert_matches_sql(run.rows, get_reference_sql(name), run.data_dir) > 0


@pytest.mark.parametrize("data", ["epoch_dir"])
@pytest.mark.parametrize(
    "name", [name for name in EXACT_QUERIES if name.startswith("stream_")]
)
def test_replays_preserve_pre_epoch_rows(run, name):
    assert assert_matches_sql(run.rows, get_reference_sql(name), run.data_dir) > 0


@pytest.mark.parametrize("data", ["awkward_dir"])
@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_queries_return_distinct_rows_on_edge_cases(run):
    assert len(set(arrow_to_sorted_tuples(run.rows))) == run.rows.num_rows


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(run):
    assert run.rows.num_rows == 0
