"""Cluster driving styles from the pair feed with streaming k-means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_seconds

from gantryflow.functions.clock import DAY_S
from gantryflow.functions.speed import speed_kmh
from gantryflow.models.clusters import (
    STYLE_FEATURES,
    NUM_DRIVING_STYLES,
    style_features,
)
from gantryflow.models.kmeans import CLUSTERING_SCHEMA, Clustering
from gantryflow.operators.pairs import PAIR_COLUMNS, pair_duration_s
from gantryflow.sources.batch_folder import BatchFolder
from gantryflow.sources.feeds import require_folder_output
from gantryflow.sources.keyed_table import KeyedTable
from gantryflow.sources.scratch import cached
from gantryflow.streaming.event_time import DEFAULT_LATENESS_S
from gantryflow.streaming.inputs import read_timed_pair_stream
from gantryflow.streaming.job import Stage, StreamJob
from gantryflow.streaming.outputs import get_nullable_schema
from gantryflow.streaming.state import first_copies

PLATE_STYLES_SCHEMA = (
    "plate bigint, mean_speed_kmh double, mean_travel_s double, cluster_id int"
)
_MODEL_SCHEMA = f"{CLUSTERING_SCHEMA}, as_of_s bigint"

# Exponential decay factor: earlier drives lose 5% of their weight per day of event time.
DECAY = 0.95


def driving_styles_job(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    lateness_s: int | None = DEFAULT_LATENESS_S,
    decay: float = DECAY,
) -> StreamJob:
    """Maintain three driving style clusters and each plate's cluster assignment.

    The first stage deduplicates complete pairs. The second maintains running means per plate and
    updates the centroids with one streaming k-means step over the plates changed in each batch.
    Those plates are upserted into ``<output>/plates`` with their cluster ID, along with any other
    plate whose nearest centroid changed. ``<output>/model`` stores the centroids after each batch.
    Cluster IDs are assigned in ascending order of speed at the initial fit and remain stable.
    """
    require_folder_output(output)
    drive_store = BatchFolder(spark, f"{progress}/drives")
    model_store = BatchFolder(spark, f"{output}/model")
    table = KeyedTable(spark, f"{output}/plates", PLATE_STYLES_SCHEMA, ["plate"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            previous_model_df = model_store.read_last(_MODEL_SCHEMA, before=batch_id)
            inactive_df = table.read(before=batch_id).join(batch_df, "plate", "anti")
            model, as_of_s = _update_clustering(
                previous_model_df, batch_df, inactive_df, decay
            )
            model_df = model.to_table(spark).withColumn(
                "as_of_s", lit(as_of_s).cast("bigint")
            )
            model_store.append(model_df, batch_id)
            reassigned_df = inactive_df.filter(col("cluster_id") != model.nearest())
            updates_df = batch_df.unionByName(reassigned_df, allowMissingColumns=True)
            table.upsert(updates_df.withColumn("cluster_id", model.nearest()), batch_id)

    pairs = first_copies(
        read_timed_pair_stream(spark, source), PAIR_COLUMNS, "last_seen", lateness_s
    )
    new_drives = pairs.select(
        "plate",
        pair_duration_s().alias("travel_s"),
        speed_kmh(col("length_km"), pair_duration_s()).alias("speed_kmh"),
        unix_seconds("last_seen").alias("as_of_s"),
    )
    latest_event_s = F.max("as_of_s").alias("as_of_s")
    features = style_features(
        drive_store.stream(get_nullable_schema(new_drives)), latest_event_s
    )
    stages = [
        Stage(
            "distinct-drives",
            new_drives,
            "update",
            drive_store.append,
            f"{progress}/distinct",
        ),
        Stage("driving-styles", features, "update", write_batch, f"{progress}/styles"),
    ]
    return StreamJob(stages, table.read)


def _update_clustering(
    previous_model_df: DataFrame,
    batch_df: DataFrame,
    inactive_df: DataFrame,
    decay: float,
) -> tuple[Clustering, int | None]:
    """Return the model updated with ``batch_df`` and the event time of its latest drive."""
    model = Clustering.from_table(previous_model_df)
    previous_as_of_s = previous_model_df.agg(F.max("as_of_s")).first()[0]
    as_of_s = batch_df.agg(greatest(F.max("as_of_s"), lit(previous_as_of_s))).first()[0]
    if model is None or len(model.centres) < NUM_DRIVING_STYLES:
        training_df = batch_df.unionByName(inactive_df, allowMissingColumns=True)
        return (
            Clustering.unfitted(STYLE_FEATURES, training_df).fit(
                training_df, NUM_DRIVING_STYLES
            ),
            as_of_s,
        )
    weight = F.pow(lit(decay), (as_of_s - col("as_of_s")) / DAY_S)
    return (
        model.update(batch_df, weight, decay ** ((as_of_s - previous_as_of_s) / DAY_S)),
        as_of_s,
    )
