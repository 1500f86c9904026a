"""Road network operators: match gates to segments and chain segments into routes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    lit,
    posexplode,
    size,
)

from gantryflow.operators.dimensions import broadcast_if_small
from gantryflow.sources.scratch import ScratchWorkspace, materialize

SEGMENT_KEYS = ("entry_gate", "exit_gate")

_DOUBLINGS_PER_PASS = 2


def segments_by_gate(segments: DataFrame) -> DataFrame:
    """Explode each segment into one row per gate, with ``gate`` as the join key.

    This turns "the gate is the entry or the exit" into an equi-join.
    """
    gate = explode(array_distinct(array(*SEGMENT_KEYS))).alias("gate")
    return broadcast_if_small(segments).select(gate, *SEGMENT_KEYS, "length_km")


def match_segments(
    sightings: DataFrame, segments: DataFrame, keep_unmatched: bool
) -> DataFrame:
    """Join batch or streaming sightings to every segment that starts or ends at their gate.

    With ``keep_unmatched``, unmatched sightings are kept with null segment columns.
    """
    matched = sightings.join(
        segments_by_gate(segments), "gate", "left" if keep_unmatched else "inner"
    )
    return matched.select(*sightings.columns, *SEGMENT_KEYS, "length_km")


def find_unmatched_sightings(sightings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the sightings whose gate is null or belongs to no segment."""
    return sightings.join(segments_by_gate(segments), "gate", "left_anti").select(
        sightings.columns
    )


def triples(segments: DataFrame) -> DataFrame:
    """Return ``from_gate``, ``gate`` and ``to_gate`` for each pair of consecutive segments."""
    incoming = segments.select(*SEGMENT_KEYS).toDF("from_gate", "gate")
    outgoing = segments.select(*SEGMENT_KEYS).toDF("gate", "to_gate")
    return incoming.join(outgoing, "gate").select("from_gate", "gate", "to_gate")


def walks(segments: DataFrame) -> DataFrame:
    """Return the ``gates`` and ``lengths`` of the longest acyclic path from each entry gate.

    At most one segment starts at each gate, so the path is unique. Uses path doubling: each
    iteration extends a path with the one that starts at its last gate.
    """
    paths = _truncate_at_cycle(segments, array(*SEGMENT_KEYS), array("length_km"))
    max_hops = 1
    with ScratchWorkspace(segments.sparkSession) as workspace:
        while True:
            previous_paths = paths
            for _ in range(_DOUBLINGS_PER_PASS):
                paths = _double_paths(paths)
                max_hops *= 2
            may_extend = size("lengths") == max_hops
            paths, metrics = workspace.store_with(
                paths, "walks", open=count_if(may_extend)
            )
            workspace.release(previous_paths)
            if not metrics["open"]:
                return materialize(paths, "walks")


def routes(segments: DataFrame) -> DataFrame:
    """Return every acyclic sequence of segments, with its ``hops`` and ``route_km``."""
    route_km = aggregate(
        F.slice("lengths", 1, "hops"), lit(0.0), lambda total, km: total + km
    )
    return (
        walks(segments)
        .select("from_gate", "lengths", posexplode("gates").alias("hops", "to_gate"))
        .filter(col("hops") > 0)
        .select("from_gate", "to_gate", "hops", route_km.alias("route_km"))
    )


def corridors(segments: DataFrame) -> DataFrame:
    """Return the paths from ``walks`` that start at a gate with no incoming segment."""
    exits = segments.select(col("exit_gate").alias("from_gate"))
    return walks(segments).join(exits, "from_gate", "left_anti")


def _double_paths(paths: DataFrame) -> DataFrame:
    extensions = paths.toDF("via", "more_gates", "more_lengths")
    return _truncate_at_cycle(
        paths.join(extensions, element_at("gates", -1) == col("via"), "left"),
        coalesce(concat("gates", "more_gates"), "gates"),
        coalesce(concat("lengths", "more_lengths"), "lengths"),
    )


def _truncate_at_cycle(df: DataFrame, gates: Column, lengths: Column) -> DataFrame:
    # After closing a cycle a path only revisits gates, so the distinct gates form a prefix.
    gates = array_distinct(gates)
    return df.select(
        element_at(gates, 1).alias("from_gate"),
        gates.alias("gates"),
        F.slice(lengths, 1, size(gates) - 1).alias("lengths"),
    )
