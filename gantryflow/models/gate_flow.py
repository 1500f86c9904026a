"""Forecast a day's hourly traffic at every gate.

Each gate's prior is the network-wide hourly profile for the day type (weekday or weekend), scaled
by the gate's share of traffic. The gate's own history gets more weight as its read count grows,
which avoids overfitting to noise at low-volume gates.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from gantryflow.functions.clock import HOUR_S, at_second_of_day, is_weekend
from gantryflow.models.forecast import BacktestResult
from gantryflow.operators.gates import hourly_reads
from gantryflow.sources.batch_folder import BatchFolder
from gantryflow.sources.scratch import materialize_with_metrics

MODEL_SCHEMA = (
    "gate bigint, weekend boolean, hour int, predicted_reads double, flat_reads double"
)

# Strength of the network-wide prior, as a pseudo-count of reads per gate and hour.
PRIOR_READS = 10.0


def fit_gate_flow(hourly_counts: DataFrame, training_days: list[dt.date]) -> DataFrame:
    """Fit the model on the ``hourly_reads`` of ``training_days`` and return the model table.

    A day type (weekday or weekend) with no training days falls back to the other type's data.
    """

    def aggregate_day_type(weekend: bool) -> Column:
        num_matching_days = sum(
            (day.weekday() >= 5) == weekend for day in training_days
        )
        day_filter = (
            is_weekend("seen_day") == weekend if num_matching_days else lit(True)
        )
        reads_by_hour = [
            F.sum(when(day_filter & (col("hour") == hour), col("count")).otherwise(0))
            for hour in range(24)
        ]
        return struct(
            lit(weekend).alias("weekend"),
            lit(num_matching_days or len(training_days)).alias("days"),
            array(*reads_by_hour).alias("by_hour"),
        )

    def sum_reads_by(*keys: str) -> Column:
        return F.sum("reads").over(Window.partitionBy("weekend", *keys))

    day_type_stats = array(
        aggregate_day_type(weekend=False), aggregate_day_type(weekend=True)
    )
    expected = col("gate_share") * sum_reads_by("hour")
    correction = (col("reads") + PRIOR_READS) / (expected + PRIOR_READS)
    network_reads = F.sum("gate_reads").over(Window.partitionBy("weekend", "hour"))
    return (
        hourly_counts.groupBy("gate")
        .agg(F.sum("count").alias("gate_reads"), day_type_stats.alias("kinds"))
        .select("gate", "gate_reads", inline("kinds"))
        .select("*", posexplode("by_hour").alias("hour", "reads"))
        .withColumn("gate_share", col("gate_reads") / network_reads)
        .select(
            "gate",
            "weekend",
            "hour",
            (expected * correction / col("days")).alias("predicted_reads"),
            (col("gate_reads") / (24 * max(len(training_days), 1))).alias("flat_reads"),
        )
    )


def forecast_gate_flow(spark: SparkSession, model: str, day: dt.date) -> DataFrame:
    """Predict hourly reads at every gate on ``day`` using a saved model."""
    return _predict(BatchFolder(spark, model).read_last(MODEL_SCHEMA), day).select(
        "gate", "hour_start", "predicted_reads"
    )


def backtest_gate_flow(sightings: DataFrame, output: str) -> BacktestResult:
    """Hold out the last day with reads and forecast it from the preceding days.

    The model is saved to ``<output>/model``. Its mean squared error and that of a flat per-gate
    baseline are saved to ``<output>/errors``.
    """
    spark = sightings.sparkSession
    hourly_counts, metrics = materialize_with_metrics(
        hourly_reads(sightings), "hourly-reads", days=collect_set("seen_day")
    )
    *training_days, test_day = sorted(metrics["days"]) or [None]
    is_test = col("seen_day") == lit(test_day)
    model = BatchFolder(spark, f"{output}/model").save(
        fit_gate_flow(hourly_counts.filter(~is_test), training_days)
    )
    scored = (
        _predict(model, test_day)
        .join(hourly_counts.filter(is_test), ["gate", "hour"], "left")
        .withColumn("actual_reads", coalesce("count", lit(0)))
    )
    errors = scored.agg(
        avg((col("predicted_reads") - col("actual_reads")) ** 2).alias("model_mse"),
        avg((col("flat_reads") - col("actual_reads")) ** 2).alias("baseline_mse"),
    )
    return BacktestResult(
        scored.select("gate", "hour_start", "actual_reads", "predicted_reads"),
        BatchFolder(spark, f"{output}/errors").save(errors),
    )


def _predict(model: DataFrame, day: dt.date | None) -> DataFrame:
    date = lit(day).cast("date")
    return model.filter(col("weekend") == is_weekend(date)).withColumn(
        "hour_start", at_second_of_day(date, col("hour") * HOUR_S)
    )
