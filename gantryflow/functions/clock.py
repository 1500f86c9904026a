"""UTC time arithmetic.

Everything is computed from epoch seconds, so no result depends on the session's time zone.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    right,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
    window,
)

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400

# Reporting slots last ten minutes; sliding windows span two slots and slide by one.
SLOT_S = 600
WINDOW_S = 1200


def as_utc(timestamp: dt.datetime) -> dt.datetime:
    """Attach UTC to a naive datetime; return a timezone-aware one unchanged."""
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, after truncating both to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Truncate ``time`` to whole seconds and add ``seconds``."""
    return timestamp_seconds(unix_seconds(time) + seconds)


def period_index(time: Column | str, period_s: int) -> Column:
    """Return the index of the period containing ``time``, counted from the epoch."""
    return floor(unix_seconds(time) / period_s)


def period_start(time: Column | str, period_s: int) -> Column:
    """Return the start of the period containing ``time``."""
    return timestamp_seconds(period_index(time, period_s) * period_s)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(period_index(time, DAY_S).cast("int"))


def at_second_of_day(day: Column | str, offset_s: Column | int) -> Column:
    """Return the timestamp ``offset_s`` seconds after midnight UTC on ``day``."""
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY_S + offset_s)


def second_of_day(time: Column | str) -> Column:
    """Return the seconds since midnight UTC."""
    return pmod(unix_seconds(time), lit(DAY_S))


def hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour, 0 to 23."""
    return (second_of_day(time) / HOUR_S).cast("int")


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def in_day_range(
    day: Column, first_day: dt.date | None, last_day: dt.date | None
) -> Column:
    """Check whether ``day`` is in the inclusive range; ``None`` leaves that side unbounded."""
    after_start = lit(True) if first_day is None else day >= lit(first_day)
    before_end = lit(True) if last_day is None else day <= lit(last_day)
    return after_start & before_end


def sliding_window(time: Column | str) -> Column:
    """Assign ``time`` to its two twenty-minute sliding windows, in a column named ``window``."""
    return window(time, f"{WINDOW_S} seconds", f"{SLOT_S} seconds")


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct to ``window_start`` and ``window_end``."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def time_text(time: Column | str) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")


def format_time_of_day(time: Column | str) -> Column:
    """Format ``time`` as ``HH:mm:ss`` in UTC."""
    return right(time_text(time), lit(8))
