"""Event-time watermarks and end-of-feed signaling."""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from gantryflow.functions.clock import DAY_S, MINUTE_S, as_utc
from gantryflow.sources.batch_folder import BatchFolder

DEFAULT_LATENESS_S = 20 * MINUTE_S

StatefulTransform = Callable[[DataFrame], DataFrame]

_YEAR_S = 365 * DAY_S
# About 95,000 years from now: later than any record timestamp plus any allowed lateness.
_END_OF_TIME_S = 3 * 10**12


def limit_lateness(
    transform: StatefulTransform, df: DataFrame, time_col: str, lateness_s: int | None
) -> DataFrame:
    """Apply a stateful transform with a watermark of ``lateness_s`` seconds on ``time_col``.

    The watermark bounds state size, and rows behind it may be dropped. If ``lateness_s`` is
    ``None``, no rows are dropped and state is never evicted.

    Spark's watermark starts at the Unix epoch and drops earlier events regardless of the delay.
    All timestamps are therefore shifted forward by the whole years in ``lateness_s`` before the
    transform and shifted back afterwards.
    """
    if lateness_s is None:
        return transform(df)
    offset_s = lateness_s // _YEAR_S * _YEAR_S
    watermarked_df = _shift_timestamps(df, offset_s).withWatermark(
        time_col, f"{lateness_s} seconds"
    )
    return _shift_timestamps(transform(watermarked_df), -offset_s)


def compute_lossless_lateness_s(max_out_of_order_s: int, first_event_s: int) -> int:
    """Return a watermark delay that drops no rows, given the worst lateness and earliest event."""
    return max(max_out_of_order_s + 1, _YEAR_S - first_event_s)


@dataclass(frozen=True)
class EndOfFeedSignal:
    """Signals to a stage that its input feed has ended.

    Spark closes a window only when later input advances the watermark past it, so the final
    windows of a bounded feed would never close. The stage therefore also reads a control
    folder, where ``declare`` writes a sentinel row that advances the watermark past all events.
    The sentinel is not part of the feed and is filtered out before the stage's transform.
    """

    spark: SparkSession
    progress: str

    @property
    def _notices(self) -> BatchFolder:
        return BatchFolder(self.spark, f"{self.progress}/end")

    def limit_lateness(
        self,
        transform: StatefulTransform,
        df: DataFrame,
        time_col: str,
        lateness_s: int,
    ) -> DataFrame:
        """Apply ``limit_lateness`` with a watermark that also advances when the feed ends."""
        sentinel_time = timestamp_seconds(lit(_END_OF_TIME_S))
        # Use zeros: Spark pushes the not-null filters of downstream joins below the watermark.
        placeholders = [
            lit(0).cast(field.dataType).alias(field.name)
            for field in df.schema
            if field.name != time_col
        ]
        sentinel_df = self._notices.stream("id bigint").select(
            *placeholders, sentinel_time.alias(time_col)
        )

        def apply_without_sentinel(watermarked_df: DataFrame) -> DataFrame:
            return transform(watermarked_df.filter(col(time_col) < sentinel_time))

        return limit_lateness(
            apply_without_sentinel, df.unionByName(sentinel_df), time_col, lateness_s
        )

    def declare(self, ended_at: dt.datetime) -> None:
        """Mark the feed as ended at ``ended_at``. The stage accepts no input after its next run."""
        if not self._notices.batches():
            sentinel_df = self.spark.range(1, numPartitions=1)
            self._notices.append(sentinel_df, batch=int(as_utc(ended_at).timestamp()))

    def covers(self, timestamp: Column) -> Column:
        """Return a predicate that the feed is still open or ended at or after ``timestamp``."""
        end_times_s = self._notices.batches()
        return unix_seconds(timestamp) <= end_times_s[0] if end_times_s else lit(True)


def _shift_timestamps(df: DataFrame, seconds: int) -> DataFrame:
    if not seconds:
        return df
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {
            name: timestamp_micros(unix_micros(name) + seconds * 10**6)
            for name in timestamp_cols
        }
    )
