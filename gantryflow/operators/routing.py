"""Travel times and missed-gate interpolation for multi-segment routes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    first,
    floor,
    get,
    lag,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from gantryflow.functions.clock import (
    HOUR_S,
    add_seconds,
    period_index,
    seconds_between,
)
from gantryflow.operators import network
from gantryflow.operators.dimensions import broadcast_if_small, cross_join_periods
from gantryflow.operators.histograms import build_histogram, weighted_median
from gantryflow.operators.passages import MAX_TRAVEL_S
from gantryflow.operators.reads import (
    time_block_index,
    deduplicate_reads,
    with_previous_read,
)
from gantryflow.sources.scratch import materialize, materialize_with_metrics

_JOINS_PER_PLAN = 16


def route_travel_times(passages: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the count and mean duration of uninterrupted drives along each route.

    A journey of n passages contains n(n+1)/2 drives. To avoid enumerating them, elapsed times are
    summed by position across journeys with the same first gate and length. The total duration of
    their drives on a route is the difference of two such sums.
    """
    group_keys = ["first_gate", "length"]
    journey_sums = materialize(
        _assign_journey_positions(passages)
        .groupBy(*group_keys, "position", "entry_gate")
        .agg(
            count("*").alias("journeys"),
            F.sum(seconds_between("started_at", "entered_at")).alias("entered_s"),
            F.sum(seconds_between("started_at", "exited_at")).alias("exited_s"),
        ),
        "journey-sums",
    )
    entry_sums = journey_sums.drop("exited_s").withColumnRenamed(
        "entry_gate", "from_gate"
    )
    exit_sums = journey_sums.select(*group_keys, "position", "exited_s")
    drive_count = coalesce(
        F.sum(when(col("exited_s").isNotNull(), col("journeys"))), lit(0)
    )
    total_s = F.sum(col("exited_s") - col("entered_s"))
    return (
        network.routes(segments)
        .join(entry_sums, "from_gate", "left")
        .withColumn("position", col("position") + col("hops") - 1)
        .join(exit_sums, [*group_keys, "position"], "left")
        .groupBy("from_gate", "to_gate", "hops", "route_km")
        .agg(
            drive_count.alias("drives"),
            try_divide(total_s, drive_count).alias("mean_travel_s"),
        )
    )


def interpolate_missed_gates(sightings: DataFrame, segments: DataFrame) -> DataFrame:
    """Infer which gates a plate passed without being read, and when, assuming constant speed."""
    steps = with_previous_read(deduplicate_reads(sightings))
    return explode_skipped_gates(steps, segments).select(
        "plate",
        "from_gate",
        col("previous_at").alias("from_seen_at"),
        "to_gate",
        "missed_gate",
        "offset_s",
    )


def explode_skipped_gates(
    steps: DataFrame, segments: DataFrame, two_way: bool = False
) -> DataFrame:
    """Explode each read into one row per ``missed_gate`` on the route from the previous read.

    ``offset_s`` is the time from the previous read to the missed gate. Steps averaging twenty
    minutes or more per segment are dropped, as the vehicle is assumed to have left the road. With
    ``two_way``, routes also match in reverse where none exists for that direction.
    """
    routes = network.routes(segments)
    join_keys = ["previous_gate", "gate"]
    route_lookup = routes.select("*", "from_gate", "to_gate").toDF(
        *routes.columns, *join_keys
    )
    if two_way:
        reverse_routes = routes.select("*", "to_gate", "from_gate").toDF(
            *route_lookup.columns
        )
        route_lookup = route_lookup.unionByName(
            reverse_routes.join(route_lookup.select(join_keys), join_keys, "anti")
        )
    # A route's intermediate gates are the endpoints of the shorter routes with the same origin.
    waypoints = routes.toDF("from_gate", "missed_gate", "stop_no", "stop_km")

    gap_s = col("gap_s")
    hops = col("hops")
    stop_km = col("stop_km")
    is_forward = col("previous_gate") == col("from_gate")
    driven_km = when(is_forward, stop_km).otherwise(col("route_km") - stop_km)
    return (
        steps.join(broadcast_if_small(route_lookup.filter(hops > 1)), join_keys)
        .filter((gap_s > 0) & (gap_s < hops * (MAX_TRAVEL_S + 1)))
        .withColumn("stop_no", explode(sequence(lit(1), hops - 1)))
        .join(broadcast_if_small(waypoints), ["from_gate", "stop_no"])
        .withColumn("offset_s", try_divide(gap_s * driven_km, "route_km"))
    )


def compute_corridor_travel_times(
    passages: DataFrame, segments: DataFrame
) -> DataFrame:
    """Estimate each corridor's travel time for departures at the start of each hour with traffic.

    Each segment uses its median travel time for the hour in which the vehicle reaches it, falling
    back to its overall median if no passage started in that hour.
    """
    hour = period_index("entered_at", HOUR_S).alias("hour")
    histogram = build_histogram(passages, "entry_gate", hour, "travel_s")
    medians = materialize(
        histogram.groupingSets(
            [["entry_gate", "hour"], ["entry_gate"]], "entry_gate", "hour"
        ).agg(weighted_median("travel_s").alias("median_s")),
        "hourly-medians",
    )
    hourly_medians = medians.filter(col("hour").isNotNull())
    legs, metrics = materialize_with_metrics(
        _build_corridor_legs(segments, medians.filter(col("hour").isNull())),
        "corridors",
        longest=F.max(size("legs")),
    )

    lookup = broadcast_if_small(hourly_medians).toDF("leg_gate", "leg_hour", "leg_s")
    travel_times = cross_join_periods(legs, hourly_medians, "hour").withColumn(
        "total_s", lit(0.0)
    )
    for index in range(metrics["longest"] or 0):
        leg = get("legs", index)
        arrival_hour = col("hour") + floor(col("total_s") / HOUR_S)
        leg_s = when(leg.isNull(), 0.0).otherwise(coalesce("leg_s", leg["median_s"]))
        join_condition = (leg["entry_gate"] == col("leg_gate")) & (
            arrival_hour == col("leg_hour")
        )
        travel_times = travel_times.join(lookup, join_condition, "left").select(
            *legs.columns, "hour", (col("total_s") + leg_s).alias("total_s")
        )
        if (index + 1) % _JOINS_PER_PLAN == 0:
            travel_times = materialize(travel_times, "corridor-walk")
    depart_at = timestamp_seconds(col("hour") * HOUR_S)
    return travel_times.select(
        "from_gate", "to_gate", depart_at.alias("depart_at"), "total_s"
    )


def _build_corridor_legs(segments: DataFrame, overall_medians: DataFrame) -> DataFrame:
    entry_gates = posexplode(F.slice("gates", 1, size("lengths"))).alias(
        "index", "entry_gate"
    )
    legs = sort_array(collect_list(struct("index", "entry_gate", "median_s")))
    return (
        network.corridors(segments)
        .select("from_gate", element_at("gates", -1).alias("to_gate"), entry_gates)
        .join(overall_medians, "entry_gate", "left")
        .groupBy("from_gate", "to_gate")
        .agg(legs.alias("legs"))
    )


def _assign_journey_positions(passages: DataFrame) -> DataFrame:
    """Assign each passage its position in a journey: a chain of passages linked by shared reads.

    Passages are sessionized within time blocks; only journeys near a boundary are reprocessed.
    """
    projected = passages.select(
        "plate",
        *network.SEGMENT_KEYS,
        "entered_at",
        "exited_at",
        time_block_index("entered_at").alias("block"),
    )
    sessionized = _sessionize_passages(projected, "plate", "block")
    is_within_block = time_block_index(
        add_seconds("started_at", -MAX_TRAVEL_S)
    ) == time_block_index("ended_at")
    boundary_passages = sessionized.filter(~is_within_block).select(projected.columns)
    return sessionized.filter(is_within_block).unionByName(
        _sessionize_passages(boundary_passages, "plate")
    )


def _sessionize_passages(passages: DataFrame, *partition_keys: str) -> DataFrame:
    ordered_window = Window.partitionBy(*partition_keys).orderBy("entered_at")
    is_continuation = (lag("exited_at").over(ordered_window) == col("entered_at")) & (
        lag("exit_gate").over(ordered_window) == col("entry_gate")
    )
    journey_window = Window.partitionBy(*partition_keys, "journey").orderBy(
        "entered_at"
    )
    full_journey_window = journey_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        passages.withColumn("continues", is_continuation)
        .withColumn("journey", count_if(~col("continues")).over(ordered_window))
        .select(
            *passages.columns,
            row_number().over(journey_window).alias("position"),
            count("*").over(full_journey_window).alias("length"),
            first("entry_gate").over(full_journey_window).alias("first_gate"),
            F.min("entered_at").over(full_journey_window).alias("started_at"),
            F.max("exited_at").over(full_journey_window).alias("ended_at"),
        )
    )
