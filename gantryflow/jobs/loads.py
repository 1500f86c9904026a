"""Split sightings into incremental loads by arrival time.

A load's ID is its latest arrival time in epoch microseconds. Each load contains everything
received after the previous load, up to and including that time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when


def filter_received_between(
    sightings: DataFrame, start_us: int | None, end_us: int | None
) -> DataFrame:
    """Return the sightings received in ``(start_us, end_us]``. ``None`` means unbounded."""
    if start_us is not None:
        sightings = sightings.filter(
            col("received_at") > timestamp_micros(lit(start_us))
        )
    if end_us is not None:
        sightings = sightings.filter(
            col("received_at") <= timestamp_micros(lit(end_us))
        )
    return sightings


def next_load_ids(
    sightings: DataFrame, watermark_us: int | None, max_loads: int
) -> list[int]:
    """Return the IDs of up to ``max_loads`` loads of equal duration after ``watermark_us``."""
    received_us = unix_micros("received_at")
    new_sightings = filter_received_between(sightings, watermark_us, None)
    min_us, max_us = new_sightings.agg(F.min(received_us), F.max(received_us)).first()
    if min_us is None:
        return []
    cutoffs = [
        min_us + (max_us - min_us) * i // max_loads for i in range(1, max_loads + 1)
    ]
    load_ids = new_sightings.agg(
        *(F.max(when(received_us <= cutoff, received_us)) for cutoff in cutoffs)
    )
    return sorted(set(load_ids.first()))
