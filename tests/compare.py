"""Compare Spark results against equivalent DuckDB SQL queries."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gantryflow import schemas


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to an Arrow table with naive UTC timestamps."""
    table = df.toArrow()
    naive_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def arrow_to_sorted_tuples(table: pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted by non-float columns first so rounding cannot reorder them."""
    sort_columns = sorted(
        table.schema.names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    table = table.sort_by([(name, "ascending") for name in sort_columns])
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples; nulls sort last."""
    return arrow_to_sorted_tuples(to_arrow(df.select(*columns) if columns else df))


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> int:
    """Assert equal column names, types and rows; return the number of rows."""
    actual = to_arrow(result) if isinstance(result, DataFrame) else result
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for left, right in zip(
        arrow_to_sorted_tuples(actual), arrow_to_sorted_tuples(expected), strict=True
    ):
        assert left == right or all(map(_values_match, left, right)), (left, right)
    return actual.num_rows


def _values_match(
    left: float | dt.datetime | None, right: float | dt.datetime | None
) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas with naive UTC timestamps."""
    return to_arrow(df).to_pandas()


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query over the tables in ``data_dir`` and return a pandas DataFrame."""
    return connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pandas()
