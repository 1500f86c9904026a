"""Cluster vehicles by driving style and gate-days by hourly traffic profile."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, percentile_approx, sqrt, when

from gantryflow.functions.clock import is_weekend
from gantryflow.functions.speed import MAX_PLAUSIBLE_KMH
from gantryflow.models.kmeans import CLUSTERING_SCHEMA, Clustering, squared_distance
from gantryflow.operators.gates import hourly_reads
from gantryflow.sources.batch_folder import BatchFolder
from gantryflow.sources.scratch import materialize, materialize_with_metrics

NUM_DRIVING_STYLES = 3
STYLE_FEATURES = ("mean_speed_kmh", "mean_travel_s")
NUM_DAY_PROFILES = 4
HOUR_SHARE_COLUMNS = tuple(f"share_{hour:02d}" for hour in range(24))


def style_features(passages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute mean speed, mean travel time and ``extra_aggs`` per plate, excluding implausible speeds."""
    means = avg("speed_kmh").alias("mean_speed_kmh"), avg("travel_s").alias(
        "mean_travel_s"
    )
    plausible = passages.filter(col("speed_kmh") <= MAX_PLAUSIBLE_KMH)
    return plausible.groupBy("plate").agg(*means, *extra_aggs)


def cluster_driving_styles(passages: DataFrame, output: str) -> DataFrame:
    """Cluster plates into three driving styles, numbered from the slowest, and save the model."""
    features, metrics = materialize_with_metrics(
        style_features(passages),
        "style-features",
        thirds=percentile_approx("mean_speed_kmh", [1 / 3, 2 / 3]),
    )
    lower_tertile, upper_tertile = metrics["thirds"] or (0.0, 0.0)
    speed = col("mean_speed_kmh")
    speed_bucket = (
        when(speed <= lower_tertile, 0).when(speed <= upper_tertile, 1).otherwise(2)
    )
    clustering = Clustering.unfitted(STYLE_FEATURES, features).fit(
        features, NUM_DRIVING_STYLES, speed_bucket
    )
    BatchFolder(passages.sparkSession, output).save(
        clustering.to_table(passages.sparkSession)
    )
    return features.withColumn("cluster_id", clustering.nearest())


def assign_driving_styles(
    spark: SparkSession, passages: DataFrame, model: str
) -> DataFrame:
    """Assign driving styles to new plates using a saved model."""
    clustering = Clustering.from_table(
        BatchFolder(spark, model).read_last(CLUSTERING_SCHEMA)
    )
    if clustering is None:
        raise FileNotFoundError(f"no driving styles are saved in {model}")
    return style_features(passages).withColumn("cluster_id", clustering.nearest())


def cluster_gate_days(sightings: DataFrame, output: str) -> DataFrame:
    """Cluster gate-days into four hourly traffic profiles and save each cluster's mean profile.

    A large ``distance`` from the mean profile indicates an anomalous day.
    """
    total_reads = F.sum("count")
    shares = [
        (
            F.sum(when(col("hour") == hour, col("count")).otherwise(0)) / total_reads
        ).alias(name)
        for hour, name in enumerate(HOUR_SHARE_COLUMNS)
    ]
    gate_days = materialize(
        hourly_reads(sightings)
        .groupBy("gate", "seen_day")
        .agg(total_reads.alias("day_reads"), *shares),
        "gate-days",
    )
    clustering = Clustering.unfitted(HOUR_SHARE_COLUMNS).fit(
        gate_days, NUM_DAY_PROFILES, is_weekend("seen_day")
    )
    assigned = gate_days.withColumn("cluster_id", clustering.nearest())
    profiles = BatchFolder(sightings.sparkSession, output).save(
        assigned.groupBy("cluster_id").agg(
            count("*").alias("gate_days"),
            array(*map(avg, HOUR_SHARE_COLUMNS)).alias("hour_shares"),
        )
    )
    distance = sqrt(squared_distance(array(*HOUR_SHARE_COLUMNS), col("hour_shares")))
    return assigned.join(profiles, "cluster_id").select(
        "gate", "seen_day", "day_reads", "cluster_id", distance.alias("distance")
    )
