"""Per-gate traffic statistics: lane usage, peak hours and traffic share."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
)

from gantryflow.functions.clock import (
    DAY_S,
    HOUR_S,
    SLOT_S,
    at_second_of_day,
    hour_of_day,
    second_of_day,
    utc_day,
)
from gantryflow.functions.countries import normalize_country_code
from gantryflow.operators.network import SEGMENT_KEYS
from gantryflow.operators.passages import MAX_TRAVEL_S
from gantryflow.operators.reads import (
    READ_KEYS,
    deduplicate_reads,
    with_previous_read_within,
    filter_valid_sightings,
    drop_null_rows,
)

UNKNOWN_COUNTRY = "UNKNOWN"

# Every subset of the three dimensions is a prefix of one of these sort orders.
_ROLLUP_ORDERS = (
    ("country", "seen_day", "gate"),
    ("seen_day", "gate"),
    ("gate", "country"),
)


def gate_lanes(sightings: DataFrame, gate: int | None = None) -> DataFrame:
    """Return each lane's first sighting and share of its gate's traffic, optionally for one gate."""
    valid_sightings = drop_null_rows(sightings, "gate", "seen_at")
    if gate is not None:
        valid_sightings = valid_sightings.filter(col("gate") == gate)
    # Structs sort nulls first; an is-null flag before each nullable field sorts them last.
    first_sighting = F.min(
        struct(
            "seen_at",
            "received_at",
            isnull("plate"),
            "plate",
            isnull("country"),
            "country",
        )
    )
    gate_total = F.sum("sightings").over(Window.partitionBy("gate"))
    return (
        valid_sightings.groupBy("gate", "lane")
        .agg(
            first_sighting["seen_at"].alias("first_seen"),
            first_sighting["plate"].alias("plate"),
            first_sighting["country"].alias("country"),
            count("*").alias("sightings"),
        )
        .withColumn("lane_share", col("sightings") / gate_total)
    )


def infer_lane_directions(sightings: DataFrame, segments: DataFrame) -> DataFrame:
    """Count forward and backward moves per segment and lane, and infer the majority direction."""
    reads = (
        filter_valid_sightings(sightings)
        .groupBy(*READ_KEYS)
        .agg(F.min("lane").alias("read_lane"))
    )
    moves = (
        with_previous_read_within(reads, MAX_TRAVEL_S, {"lane": ("read_lane", 1)})
        .filter(col("gap_s").between(1, MAX_TRAVEL_S))
        .groupBy("previous_gate", "gate", "lane")
        .count()
    )
    direction_cols = ("previous_gate", "gate", "along")
    forward_segments = segments.select(*SEGMENT_KEYS, *SEGMENT_KEYS, lit(True)).toDF(
        *SEGMENT_KEYS, *direction_cols
    )
    backward_segments = segments.select(
        *SEGMENT_KEYS, *SEGMENT_KEYS[::-1], lit(False)
    ).toDF(*SEGMENT_KEYS, *direction_cols)
    forward_count = F.sum(when(col("along"), col("count")).otherwise(0))
    backward_count = F.sum("count") - forward_count
    direction = (
        when(forward_count > backward_count, "forward")
        .when(forward_count < backward_count, "backward")
        .otherwise("tie")
    )
    return (
        moves.join(
            forward_segments.unionByName(backward_segments), ["previous_gate", "gate"]
        )
        .groupBy(*SEGMENT_KEYS, "lane")
        .agg(
            forward_count.alias("forward_moves"),
            backward_count.alias("backward_moves"),
            direction.alias("direction"),
        )
    )


def hourly_reads(sightings: DataFrame) -> DataFrame:
    """Return the ``count`` of deduplicated reads per gate, ``seen_day`` and ``hour``."""
    day = utc_day("seen_at").alias("seen_day")
    hour = hour_of_day("seen_at").alias("hour")
    return deduplicate_reads(sightings).groupBy("gate", day, hour).count()


def find_peak_hours(sightings: DataFrame) -> DataFrame:
    """Find the busiest 60-minute window per gate and day, sliding every 10 minutes."""
    slots_per_window = HOUR_S // SLOT_S
    slots_per_day = DAY_S // SLOT_S
    slot = col("slot")
    window_starts = sequence(
        greatest(slot - slots_per_window + 1, lit(0)),
        least(slot, lit(slots_per_day - slots_per_window)),
    )
    gate_day_keys = ("gate", "seen_day")
    peak = F.min(struct((-col("span_reads")).alias("fewer"), "start"))
    return (
        deduplicate_reads(sightings)
        .groupBy(
            "gate",
            utc_day("seen_at").alias("seen_day"),
            floor(second_of_day("seen_at") / SLOT_S).alias("slot"),
        )
        .count()
        .withColumn(
            "day_reads", F.sum("count").over(Window.partitionBy(*gate_day_keys))
        )
        .withColumn("start", explode(window_starts))
        .groupBy(*gate_day_keys, "day_reads", "start")
        .agg(F.sum("count").alias("span_reads"))
        .groupBy(*gate_day_keys, "day_reads")
        .agg(
            at_second_of_day("seen_day", peak["start"] * SLOT_S).alias("peak_start"),
            F.max("span_reads").alias("peak_reads"),
        )
        .withColumn("peak_share", col("peak_reads") / col("day_reads"))
    )


def compute_traffic_shares(subset: DataFrame, all_sightings: DataFrame) -> DataFrame:
    """Aggregate ``subset`` by gate: sightings, distinct plates, time range and share of ``all_sightings``."""
    return (
        subset.groupBy("gate")
        .agg(
            count("*").alias("sightings"),
            countDistinct("plate").alias("plates"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
        .withColumn(
            "traffic_share", col("sightings") / all_sightings.agg(count("*")).scalar()
        )
    )


def build_traffic_cube(sightings: DataFrame) -> DataFrame:
    """Count sightings and exact distinct plates by day, gate and country, with all subtotals.

    Only rolled-up dimensions are null. ``cube`` with a distinct count would shuffle every row
    eight times, so each plate is first aggregated to one row per day, gate and country. Only a
    plate's first row within a subtotal counts towards distinct plates, which makes that count
    additive. As a result, only the aggregated cells are expanded into the eight grouping sets.
    """
    dimensions = {
        "seen_day": utc_day("seen_at"),
        "gate": col("gate"),
        "country": coalesce(normalize_country_code("country"), lit(UNKNOWN_COUNTRY)),
    }
    first_flags = _first_occurrence_flags()
    subtotals = [
        struct(
            *(
                col(name) if name in grouping_set else lit(None).alias(name)
                for name in dimensions
            ),
            count(when(col(f"first_{i}"), col("plate"))).alias("plates"),
        )
        for i, grouping_set in enumerate(first_flags)
    ]
    return (
        drop_null_rows(sightings, "gate", "seen_at")
        .withColumns(dimensions)
        .groupBy("plate", *dimensions)
        .count()
        .withColumns(
            {f"first_{i}": is_first for i, is_first in enumerate(first_flags.values())}
        )
        .groupBy(*dimensions)
        .agg(F.sum("count").alias("count"), array(*subtotals).alias("subtotals"))
        .select("count", inline("subtotals"))
        .groupBy(*dimensions)
        .agg(F.sum("count").alias("sightings"), F.sum("plates").alias("plates"))
    )


def _first_occurrence_flags() -> dict[tuple[str, ...], Column]:
    """Map each grouping set to a flag that marks a plate's first row within each group."""
    first_flags = {}
    for sort_cols in _ROLLUP_ORDERS:
        window = Window.partitionBy("plate").orderBy(*sort_cols)
        is_first = lag("gate").over(window).isNull()
        first_flags.setdefault((), is_first)
        for prefix_len, name in enumerate(sort_cols, 1):
            is_first = is_first | (lag(name).over(window) != col(name))
            first_flags[sort_cols[:prefix_len]] = is_first
    return first_flags
