"""Convoy detection: find vehicles that travel together.

Two passages match if they enter a segment within two seconds of each other and also exit it
within two seconds. Passages are binned on a grid of entry and exit time and joined only to
neighboring cells, so the cost scales with the number of matches rather than quadratically with
traffic. A plate's own passages never overlap, so a single plate cannot create a hot cell.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    countDistinct,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
    xxhash64,
)

from gantryflow.operators.dimensions import broadcast_if_small
from gantryflow.operators.graphs import connected_components
from gantryflow.operators.passages import MAX_TRAVEL_S
from gantryflow.operators.reads import BLOCK_S
from gantryflow.sources.scratch import ScratchWorkspace, materialize
from gantryflow.sources.sizing import limit_task_size

CO_TRAVEL_TOLERANCE_S = 2
MIN_SHARED_SEGMENTS = 3
# Cells with more passages than this are hot (e.g. stuck clocks give a whole day's vehicles the
# same timestamps) and are salted into buckets of this size. The value never affects the result.
HOT_CELL_THRESHOLD = 200

_CELL_SIZE_S = 8
_CELL_KEYS = ["entry_gate", "entry_cell", "exit_cell"]
_PLATE_PAIR_KEYS = ["plate_a", "plate_b"]


def convoy_pairs(
    passages: DataFrame,
    min_segments: int = MIN_SHARED_SEGMENTS,
    crowd_size: int = HOT_CELL_THRESHOLD,
) -> DataFrame:
    """Return plate pairs with matching passages on at least ``min_segments`` distinct segments."""
    with limit_task_size(passages), ScratchWorkspace(
        passages.sparkSession
    ) as workspace:
        points = _assign_grid_cells(passages, min_segments, workspace).withColumn(
            "team", col("plate")
        )
        return materialize(
            _find_linked_plates(points, min_segments, crowd_size, workspace),
            "convoy-pairs",
        )


def convoy_links(
    passages: DataFrame,
    min_segments: int = MIN_SHARED_SEGMENTS,
    crowd_size: int = HOT_CELL_THRESHOLD,
) -> DataFrame:
    """Return a much smaller edge set with the same connected components as ``convoy_pairs``.

    Plates in easily detected cliques are first clustered into a ``team``, with one edge per plate.
    Only plates from different teams are then compared, which avoids pairwise matches within a fleet.
    """
    with limit_task_size(passages), ScratchWorkspace(
        passages.sparkSession
    ) as workspace:
        points = _assign_grid_cells(passages, min_segments, workspace)
        teams = connected_components(
            _find_clique_edges(points, min_segments, workspace)
        ).toDF("plate", "team")
        points_with_team = points.join(broadcast_if_small(teams), "plate", "left")
        points_with_team = points_with_team.withColumn(
            "team", coalesce("team", "plate")
        )
        inter_team_edges = _find_linked_plates(
            points_with_team, min_segments, crowd_size, workspace
        ).select(_PLATE_PAIR_KEYS)
        intra_team_edges = teams.filter(col("plate") != col("team"))
        return materialize(inter_team_edges.union(intra_team_edges), "convoy-links")


def convoy_groups(links: DataFrame) -> DataFrame:
    """Return each linked plate with its convoy's ID (the minimum plate) and size."""
    members = connected_components(links.select(_PLATE_PAIR_KEYS).toDF("a", "b"))
    # Materialize so that AQE can split the skewed join partition of a very large convoy.
    convoys = materialize(
        members.groupBy("component").agg(
            F.min("node").alias("convoy_id"), count("*").alias("convoy_size")
        ),
        "convoys",
    )
    return members.join(convoys, "component").select(
        col("node").alias("plate"), "convoy_id", "convoy_size"
    )


def _find_candidate_matches(
    marked_points: DataFrame, hot_cells: DataFrame
) -> DataFrame:
    """Find matching passages from different teams where at least one is not deferred.

    Hot cells are salted to spread them across tasks, and nearby probe rows are replicated to
    every salt. A hot cell's largest team gets dedicated salts, which its own members can skip.
    """
    is_main_team = col("team") == col("main_team")
    plate_hash = xxhash64("plate")
    num_other_salts = coalesce("other_shares", lit(1))
    salt = when(is_main_team, -1 - pmod(plate_hash, "main_shares")).otherwise(
        pmod(plate_hash, num_other_salts)
    )
    min_salt = when(~is_main_team, -col("main_shares")).otherwise(0)
    probes = (
        _explode_to_neighbor_cells(
            marked_points.filter(~col("deferred")).drop(
                *hot_cells.drop(*_CELL_KEYS).columns
            )
        )
        .join(broadcast_if_small(hot_cells), _CELL_KEYS, "left")
        .withColumn("share", explode(sequence(min_salt, num_other_salts - 1)))
    )
    is_canonical_pair = col("b.deferred") | (col("a.plate") < col("b.plate"))
    condition = is_canonical_pair & (col("a.team") != col("b.team"))
    return _join_co_travel_passages(
        probes,
        marked_points.withColumn("share", salt),
        [*_CELL_KEYS, "share"],
        condition,
    )


def _find_linked_plates(
    points: DataFrame, min_segments: int, crowd_size: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Find cross-team plate pairs that share enough segments, limiting join fan-out in hot cells.

    Each plate defers its hot-cell passages on up to ``min_segments - 1`` segments. Every
    qualifying pair therefore has a match involving a non-deferred passage, so deferred passages
    are compared only for those candidate pairs.
    """
    hot_cells = workspace.store(_find_hot_cells(points, crowd_size), "crowds")
    marked_points = workspace.store(
        _mark_deferred_passages(points, hot_cells, min_segments - 1), "marked-passages"
    )
    candidates = workspace.store(
        _find_candidate_matches(marked_points, hot_cells), "met"
    )
    return (
        candidates.unionByName(
            _find_deferred_matches(candidates, marked_points.filter("deferred"))
        )
        .groupBy(_PLATE_PAIR_KEYS)
        .agg(
            countDistinct("entry_gate").alias("shared_segments"),
            count("*").alias("joint_passages"),
            timestamp_seconds(F.min("entered")).alias("first_together"),
            timestamp_seconds(F.max("exited")).alias("last_together"),
        )
        .filter(col("shared_segments") >= min_segments)
    )


def _find_clique_edges(
    points: DataFrame, min_segments: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Return spanning edges for each clique of plates that time bucketing can detect.

    All passages in the same 3 x 3 second bucket match. Plates whose consecutive passages share
    buckets on enough segments thus form a clique, and one edge from each to the minimum plate is
    sufficient. Every grid offset is tried so that bucket boundaries do not split a fleet.
    """
    bucket_size_s = CO_TRAVEL_TOLERANCE_S + 1
    entered = col("entered")
    block_bounds = (
        floor(ts / BLOCK_S) for ts in (entered, entered + min_segments * MAX_TRAVEL_S)
    )
    window = Window.partitionBy("plate", "block").orderBy("entered")
    passage = struct("entry_gate", "entered", "exited")
    run = array(*(lag(passage, offset).over(window) for offset in range(min_segments)))

    def build_bucket_key(point: Column) -> Column:
        time_buckets = (
            floor((point[name] + col("shift")) / bucket_size_s)
            for name in ("entered", "exited")
        )
        return array("shift", point["entry_gate"], *time_buckets)

    runs = workspace.store(
        points.withColumn("block", explode(sequence(*block_bounds)))
        .withColumn("run", run)
        .filter(size(array_distinct(array_compact("run.entry_gate"))) == min_segments)
        .withColumn("shift", explode(lit(list(range(bucket_size_s)))))
        .select("plate", flatten(transform("run", build_bucket_key)).alias("boxes")),
        "runs",
    )
    cliques = runs.groupBy("boxes").agg(
        F.min("plate").alias("a"), F.max("plate").alias("most")
    )
    cliques = workspace.store(cliques.filter(col("a") != col("most")), "cliques")
    edges = runs.join(cliques, "boxes").select("a", col("plate").alias("b"))
    return workspace.store(edges.filter(col("a") != col("b")).distinct(), "plain-links")


def _cell_index(seconds: Column) -> Column:
    return floor(seconds / _CELL_SIZE_S)


def _assign_grid_cells(
    passages: DataFrame, min_segments: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Keep passages of plates with enough distinct segments and add their grid cell columns."""
    points = passages.select(
        "plate",
        "entry_gate",
        unix_seconds("entered_at").alias("entered"),
        unix_seconds("exited_at").alias("exited"),
    )
    points = workspace.store(points, "passages")
    segment_counts = points.groupBy("plate").agg(
        countDistinct("entry_gate").alias("segments")
    )
    eligible_plates = workspace.store(
        segment_counts.filter(col("segments") >= min_segments), "plates"
    )
    return workspace.store(
        points.join(eligible_plates, "plate", "semi"), "points"
    ).withColumns(
        {
            "entry_cell": _cell_index(col("entered")),
            "exit_cell": _cell_index(col("exited")),
        }
    )


def _find_hot_cells(points: DataFrame, crowd_size: int) -> DataFrame:
    """Return the hot cells with their passage ``count``, largest team and salt bucket counts."""
    largest_team = F.max(struct("count", "team"))
    other_teams_count = F.sum("count") - largest_team["count"]
    return (
        points.groupBy(*_CELL_KEYS, "team")
        .count()
        .groupBy(_CELL_KEYS)
        .agg(
            F.sum("count").alias("count"),
            largest_team["team"].alias("main_team"),
            ceil(largest_team["count"] / (crowd_size + 1)).alias("main_shares"),
            ceil((other_teams_count + 1) / (crowd_size + 1)).alias("other_shares"),
        )
        .filter(col("count") > crowd_size)
    )


def _explode_to_neighbor_cells(points: DataFrame) -> DataFrame:
    for cell_col, time_col in (("entry_cell", "entered"), ("exit_cell", "exited")):
        cell_bounds = (
            _cell_index(col(time_col) + offset)
            for offset in (-CO_TRAVEL_TOLERANCE_S, CO_TRAVEL_TOLERANCE_S)
        )
        points = points.withColumn(cell_col, explode(sequence(*cell_bounds)))
    return points


def _join_co_travel_passages(
    left: DataFrame, right: DataFrame, join_keys: list[str], condition: Column
) -> DataFrame:
    """Join matching passages that satisfy ``condition``, aliasing the inputs as ``a`` and ``b``."""
    for time_col in ("entered", "exited"):
        condition &= (
            F.abs(col(f"a.{time_col}") - col(f"b.{time_col}")) <= CO_TRAVEL_TOLERANCE_S
        )
    return (
        left.alias("a")
        .join(right.alias("b"), join_keys)
        .filter(condition)
        .select(
            least("a.plate", "b.plate").alias("plate_a"),
            greatest("a.plate", "b.plate").alias("plate_b"),
            "entry_gate",
            least("a.entered", "b.entered").alias("entered"),
            greatest("a.exited", "b.exited").alias("exited"),
        )
    )


def _find_deferred_matches(candidates: DataFrame, deferred: DataFrame) -> DataFrame:
    """Match each candidate pair's deferred passages, probing from the plate that has fewer."""
    deferred_counts = deferred.groupBy("plate").agg(
        struct(count("*"), "plate").alias("load")
    )
    probes = (
        candidates.select(_PLATE_PAIR_KEYS)
        .distinct()
        .join(deferred_counts.toDF("plate_a", "load_a"), "plate_a")
        .join(deferred_counts.toDF("plate_b", "load_b"), "plate_b")
        .select(
            least("load_a", "load_b")["plate"].alias("plate"),
            greatest("load_a", "load_b")["plate"].alias("partner"),
        )
        .join(deferred, "plate")
    )
    is_partner = col("a.partner") == col("b.plate")
    return _join_co_travel_passages(
        _explode_to_neighbor_cells(probes), deferred, _CELL_KEYS, is_partner
    )


def _mark_deferred_passages(
    points: DataFrame, hot_cells: DataFrame, segments_per_plate: int
) -> DataFrame:
    """Flag each plate's hot-cell passages on its most skewed segments as ``deferred``."""
    points_with_counts = points.join(broadcast_if_small(hot_cells), _CELL_KEYS, "left")
    in_hot_cell = col("count").isNotNull()
    rank_window = Window.partitionBy("plate").orderBy(desc("company"), "entry_gate")
    hottest_segments = (
        points_with_counts.filter(in_hot_cell)
        .groupBy("plate", "entry_gate")
        .agg(F.sum("count").alias("company"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= segments_per_plate)
    )
    return points_with_counts.join(
        hottest_segments, ["plate", "entry_gate"], "left"
    ).select(
        *points_with_counts.columns,
        (in_hot_cell & col("rank").isNotNull()).alias("deferred"),
    )
