"""Small DataFrames built from Python literals."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from rows of numbers, strings and lists.

    Unlike ``createDataFrame``, this starts no Python workers and lets the optimizer see that
    the table is small or empty.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    parsed = from_json(lit(rows_json), ArrayType(struct_type))
    df = spark.range(1, numPartitions=1).select(inline(parsed))
    return df if rows else df.limit(0)
