"""Maintain a passage history table that is restated when the segment list is corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from gantryflow import schemas
from gantryflow.functions.speed import speed_kmh
from gantryflow.operators.dimensions import broadcast_if_small
from gantryflow.operators.network import SEGMENT_KEYS
from gantryflow.operators.passages import passages
from gantryflow.sources.batch_folder import BatchFolder
from gantryflow.sources.keyed_table import DELETED, KeyedTable
from gantryflow.sources.literals import create_literal_table

_PASSAGE_COLUMNS = ("plate", *SEGMENT_KEYS, "entered_at", "travel_s")
_PASSAGE_SCHEMA = "plate bigint, entry_gate bigint, exit_gate bigint, entered_at timestamp, travel_s bigint"
HISTORY_SCHEMA = f"{_PASSAGE_SCHEMA}, speed_kmh double"
CHANGES_SCHEMA = (
    f"{_PASSAGE_SCHEMA}, outcome string, old_speed_kmh double, new_speed_kmh double"
)


class PassageHistory:
    """A ``passages`` table stored with each segment list and the ``changes`` that it caused.

    All three share version numbers. The segment list is written first, so the next run can
    complete a failed run even if it is given a different list.
    """

    def __init__(self, spark: SparkSession, folder: str):
        keys = ["plate", "entry_gate", "entered_at"]
        self.table = KeyedTable(spark, f"{folder}/passages", HISTORY_SCHEMA, keys)
        self.changes = BatchFolder(spark, f"{folder}/changes")
        self.lists = BatchFolder(spark, f"{folder}/segments")

    def restate(self, sightings: DataFrame, segments: DataFrame) -> DataFrame:
        """Restate the history to match ``segments`` and return the changed rows.

        The result is empty for the initial load, and when the segment list is unchanged.
        """
        new_segments = segments.select(*SEGMENT_KEYS, "length_km")
        version = self.lists.next_batch()
        if version:
            self._apply(sightings, version - 1)
        old_segments = self.lists.read_last(schemas.SEGMENTS_SCHEMA)
        if (
            version
            and old_segments.exceptAll(new_segments)
            .union(new_segments.exceptAll(old_segments))
            .isEmpty()
        ):
            return create_literal_table(sightings.sparkSession, [], CHANGES_SCHEMA)
        self.lists.append(new_segments, version)
        self._apply(sightings, version)
        return self.changes.read_last(CHANGES_SCHEMA)

    def _apply(self, sightings: DataFrame, version: int) -> None:
        if self.table.last_version() == version:
            return
        old_segments, new_segments = (
            self.lists.read_last(schemas.SEGMENTS_SCHEMA, n)
            for n in (version, version + 1)
        )
        if not version:
            self.table.upsert(passages(sightings, new_segments), version)
            return
        self.changes.append(
            _compute_changes(self.table.read(), sightings, old_segments, new_segments),
            version,
        )
        changes = self.changes.read_last(CHANGES_SCHEMA).withColumnRenamed(
            "new_speed_kmh", "speed_kmh"
        )
        self.table.upsert(
            changes.withColumn(DELETED, col("outcome") == "deleted"), version
        )


def restate_passages(
    sightings: DataFrame, segments: DataFrame, history: str
) -> DataFrame:
    """Build the passage history, or restate it for a new segment list and return the changes."""
    return PassageHistory(sightings.sparkSession, history).restate(sightings, segments)


def _compute_changes(
    history: DataFrame,
    sightings: DataFrame,
    old_segments: DataFrame,
    new_segments: DataFrame,
) -> DataFrame:
    """Derive updates and deletes from the history; scan the sightings only for added segments."""
    lengths = old_segments.join(
        new_segments.withColumnRenamed("length_km", "new_km"),
        list(SEGMENT_KEYS),
        "left",
    )
    changed_segments = lengths.filter(~col("length_km").eqNullSafe(col("new_km")))
    restated = history.join(
        broadcast_if_small(changed_segments), list(SEGMENT_KEYS)
    ).select(
        *_PASSAGE_COLUMNS,
        when(isnull("new_km"), "deleted").otherwise("updated").alias("outcome"),
        col("speed_kmh").alias("old_speed_kmh"),
        speed_kmh(col("new_km"), col("travel_s")).alias("new_speed_kmh"),
    )

    added_segments = new_segments.join(old_segments, list(SEGMENT_KEYS), "anti")
    inserted = passages(
        sightings.limit(0) if added_segments.isEmpty() else sightings, added_segments
    ).select(
        *_PASSAGE_COLUMNS,
        lit("inserted").alias("outcome"),
        col("speed_kmh").alias("new_speed_kmh"),
    )
    return restated.unionByName(inserted, allowMissingColumns=True)
