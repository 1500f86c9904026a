"""Maintain hourly segment totals incrementally, including late-arriving sightings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, timestamp_seconds

from gantryflow.functions.clock import HOUR_S, add_seconds, period_index, utc_day
from gantryflow.jobs.loads import next_load_ids, filter_received_between
from gantryflow.operators.dimensions import broadcast_if_small
from gantryflow.operators.passages import MAX_TRAVEL_S, passages
from gantryflow.operators.reads import READ_KEYS, filter_valid_sightings
from gantryflow.operators.traffic import hourly_totals
from gantryflow.sources.batch_folder import BatchFolder
from gantryflow.sources.keyed_table import KeyedTable
from gantryflow.sources.scratch import ScratchWorkspace

TOTALS_SCHEMA = (
    "entry_gate bigint, exit_gate bigint, hour_start timestamp, passages bigint, "
    "total_travel_s bigint, min_travel_s bigint"
)
_READS_SCHEMA = "plate bigint, gate bigint, seen_at timestamp, seen_day date"
_PASSAGES_SCHEMA = "plate bigint, entry_gate bigint, exit_gate bigint, exited_at timestamp, travel_s bigint"


class HourlyTotals:
    """The hourly totals table and its upstream reads and passages, stored in one folder.

    The load ID doubles as the table version, so the totals table records which loads have been
    committed. Any partial output from a failed run is picked up by the next run.
    """

    def __init__(self, segments: DataFrame, folder: str):
        spark = segments.sparkSession
        self.segments = segments
        self.reads = BatchFolder(spark, f"{folder}/reads")
        self.passages = KeyedTable(
            spark,
            f"{folder}/passages",
            _PASSAGES_SCHEMA,
            ["plate", "entry_gate", "exited_at"],
        )
        self.table = KeyedTable(
            spark, f"{folder}/totals", TOTALS_SCHEMA, ["entry_gate", "hour_start"]
        )

    def load(self, sightings: DataFrame, received_by_us: int) -> None:
        """Merge sightings received after the last committed load, up to ``received_by_us``."""
        committed_id = self.table.last_version()
        if committed_id is not None and received_by_us <= committed_id:
            return
        batch = filter_received_between(sightings, committed_id, received_by_us)
        reads = filter_valid_sightings(batch).select(
            *READ_KEYS, utc_day("seen_at").alias("seen_day")
        )
        self.reads.append(reads, received_by_us, split_by=["seen_day"])
        with ScratchWorkspace(sightings.sparkSession) as workspace:
            self._pair_again(received_by_us, committed_id, workspace)
            self._sum_again(received_by_us, committed_id, workspace)

    def _pair_again(
        self, load_id: int, committed_id: int | None, workspace: ScratchWorkspace
    ) -> None:
        """Recompute passages for the plates and hours that new reads may affect.

        A new read can only create or invalidate passages of its plate that end within twenty
        minutes after it. Those depend only on reads from the twenty minutes before they end.
        """
        reads = self.reads.read(_READS_SCHEMA).filter(col("batch") <= load_id)
        exploded = reads.withColumn("hour", explode(_affected_hours()))
        new_reads = (
            exploded
            if committed_id is None
            else exploded.filter(col("batch") > committed_id)
        )
        scope = _HourScope(new_reads.select("plate", "hour"), workspace)

        first_day = utc_day(add_seconds(scope.start, -MAX_TRAVEL_S))
        candidates = exploded.filter(
            col("seen_day").between(first_day, utc_day(scope.end))
        )
        recomputed = passages(
            candidates.join(scope.rows, ["plate", "hour"], "semi"), self.segments
        )
        existing = scope.select(self.passages.read(), "exited_at")
        self.passages.replace(existing, scope.select(recomputed, "exited_at"), load_id)

    def _sum_again(
        self, load_id: int, committed_id: int | None, workspace: ScratchWorkspace
    ) -> None:
        """Recompute totals for the segments and hours with changed passages."""
        hour = period_index("exited_at", HOUR_S).alias("hour")
        scope = _HourScope(
            self.passages.changed_keys(committed_id).select("entry_gate", hour),
            workspace,
        )
        recomputed = hourly_totals(scope.select(self.passages.read(), "exited_at"))
        self.table.replace(
            scope.select(self.table.read(), "hour_start"), recomputed, load_id
        )


class _HourScope:
    """The (plate, hour) or (segment, hour) keys to recompute, bounded by ``start`` and ``end``."""

    def __init__(self, rows: DataFrame, workspace: ScratchWorkspace):
        keys_df, bounds = workspace.store_with(
            rows.distinct(), "hours", start=F.min("hour"), end=F.max("hour") + 1
        )
        self.rows = broadcast_if_small(keys_df)
        self.start, self.end = (
            timestamp_seconds(lit(bounds[name]).cast("bigint") * HOUR_S)
            for name in ("start", "end")
        )

    def select(self, rows: DataFrame, time_col: str) -> DataFrame:
        """Return the rows in scope, filtering by time range first to enable file skipping."""
        in_range = rows.filter(col(time_col).between(self.start, self.end))
        with_hour = in_range.withColumn("hour", period_index(time_col, HOUR_S))
        return with_hour.join(self.rows, self.rows.columns, "semi").select(rows.columns)


def merge_hourly_totals(
    sightings: DataFrame, segments: DataFrame, output: str, loads: int = 1
) -> DataFrame:
    """Update the hourly segment totals with sightings received since the last run."""
    totals = HourlyTotals(segments, output)
    resume_ids = totals.reads.batches()[-1:]
    for load_id in [
        *resume_ids,
        *next_load_ids(sightings, max(resume_ids, default=None), loads),
    ]:
        totals.load(sightings, load_id)
    return totals.table.read()


def _affected_hours() -> Column:
    last_hour = period_index(add_seconds("seen_at", MAX_TRAVEL_S), HOUR_S)
    return sequence(period_index("seen_at", HOUR_S), last_hour)
