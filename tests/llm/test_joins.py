"""Tests for the skew-aware lookup join."""

from pyspark.sql.functions import col, count, spark_partition_id, when

from gantryflow.llm import joins
from tests.llm.corpus import collect_multiset


def test_lookup_distributes_hot_key_and_handles_cold_and_missing_keys(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")
    join_key = when(col("id") % 3 == 0, 0).when(col("id") != 1, col("id"))
    skewed_df = spark.range(9000).withColumn("key", join_key)
    lookup_df = (
        skewed_df.filter("key < 6000").groupBy("key").agg(count("*").alias("uses"))
    )

    joined_df = joins.skew_aware_lookup(skewed_df, lookup_df, "key").withColumn(
        "task", spark_partition_id()
    )
    assert collect_multiset(joined_df, "uses") == {
        (3000,): 3000,
        (1,): 3999,
        (None,): 2001,
    }
    assert max(collect_multiset(joined_df.filter("uses > 1"), "task").values()) < 300
