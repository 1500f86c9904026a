"""Discover and run named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gantryflow.plans import gates, ingest, learning, live, pairing, roads, vehicles

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by function name."""
    return {
        name: function
        for module in (ingest, pairing, vehicles, gates, roads, live, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against the tables in ``data_dir``."""
    return named_queries()[name](spark, data_dir)
