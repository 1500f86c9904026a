"""Graph algorithms that use a logarithmic number of joins and truncate lineage each iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from gantryflow.sources.scratch import ScratchWorkspace, materialize


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths: the minimum ``cost`` and the fewest ``hops`` at that cost.

    ``edges`` must have one row per (``source``, ``target``), no self-loops and a positive ``cost``.
    A shortest path of more than n hops starts with a shortest path of exactly n, so extending
    only those doubles the maximum path length with each join.
    """
    paths = best_paths = edges.select("source", "target", "cost", lit(1).alias("hops"))
    max_hops = 1
    with ScratchWorkspace(edges.sparkSession) as workspace:
        while True:
            previous_paths = paths
            paths, counts = workspace.store_with(
                best_paths, "paths", open=count_if(col("hops") == max_hops)
            )
            workspace.release(previous_paths)
            if not counts["open"]:
                return materialize(paths, "paths")
            best_paths = (
                paths.unionByName(_extend_paths(paths, max_hops))
                .groupBy("source", "target")
                .agg(F.min(struct("cost", "hops")).alias("best"))
                .select("source", "target", "best.*")
            )
            max_hops *= 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its component's representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbor with the minimum hash, which shrinks any graph by a constant fraction on average.
    Neighbors are aggregated and never collected, so high-degree nodes cost no more per edge.
    """
    with ScratchWorkspace(edges.sparkSession) as workspace:
        mappings: list[DataFrame] = []
        while True:
            mappings.append(
                workspace.store(_merges(edges, seed=len(mappings)), "merge")
            )
            contracted, counts = workspace.store_with(
                _contract_edges(edges, mappings[-1]), "edges", left=count("*")
            )
            workspace.release(edges)
            edges = contracted
            if not counts["left"]:
                break

        labels = mappings.pop()
        for mapping in reversed(mappings):
            labels = mapping.join(
                labels.toDF("component", "later"), "component", "left"
            ).select("node", coalesce("later", "component").alias("component"))
        return materialize(labels, "labels")


def _extend_paths(paths: DataFrame, hops: int) -> DataFrame:
    """Extend each path of exactly ``hops`` hops with every path that starts at its target."""
    return (
        paths.filter(col("hops") == hops)
        .alias("head")
        .join(paths.alias("tail"), col("head.target") == col("tail.source"))
        .select(
            "head.source",
            "tail.target",
            (col("head.cost") + col("tail.cost")).alias("cost"),
            (col("head.hops") + col("tail.hops")).alias("hops"),
        )
        .filter(col("source") != col("target"))
    )


def _merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the node with the minimum hash among itself and its neighbors."""
    incident_edges = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    hashed_endpoints = [
        struct(xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    return incident_edges.groupBy("node").agg(
        F.min(least(*hashed_endpoints))["node"].alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel edge endpoints using ``mapping``, dropping self-loops and duplicate edges."""
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
