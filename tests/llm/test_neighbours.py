"""Tests that sharded HNSW search has high recall against brute force and returns exact scores."""

import numpy as np
import pytest

from gantryflow.llm import hnsw, neighbours, queries
from tests.llm import plain
from tests.llm.corpus import recorded, with_conflicting_columns


def search_neighbours(
    spark, base_dir, rows, k, query_filter="vec_id % 50 = 0", **size_options
):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors_df = with_conflicting_columns(vectors_df)
    index = neighbours.write_index(
        vectors_df, f"{base_dir}/index", size_options.pop("shard_rows", 4096)
    )
    return group_by_query(
        neighbours.nearest_neighbours(
            index, vectors_df.filter(query_filter), k, **size_options
        )
    )


def group_by_query(result_df) -> dict[int, list[tuple[int, float]]]:
    neighbours_by_query = {}
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        neighbours_by_query.setdefault(query_id, []).append((vec_id, score))
        assert rank == len(neighbours_by_query[query_id])
    return neighbours_by_query


def compute_recall(actual: dict, vectors: dict, k: int) -> float:
    expected = plain.nearest(vectors, [n for n in vectors if n % 50 == 0], k)
    assert actual.keys() == expected.keys()
    hits = [
        abs(dict(actual[query_id]).get(vec_id, np.inf) - score) < 1e-12
        for query_id, true_neighbours in expected.items()
        for vec_id, score in true_neighbours
    ]
    return np.mean(hits)


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in recorded(large_dir, "embeddings")
    }
    assert (
        compute_recall(
            group_by_query(queries.embedding_neighbours(spark, large_dir)), vectors, 5
        )
        > 0.97
    )


def test_recall_on_clusters_and_noise_across_shards_and_blocks(spark, tmp_path):
    rng = np.random.default_rng(1)
    clustered = np.repeat(rng.normal(size=(5, 32)), 600, axis=0) + rng.normal(
        0, 0.05, (3000, 32)
    )
    vectors = dict(
        enumerate(np.vstack([clustered, rng.normal(size=(3000, 32))]).tolist())
    )
    actual = search_neighbours(
        spark, tmp_path, vectors.items(), 10, shard_rows=2000, block_rows=50
    )
    assert compute_recall(actual, vectors, 10) > 0.97


def test_ties_among_duplicate_vectors_are_broken_by_smallest_id(spark, tmp_path):
    rows = [(n, [3.0, 4.0] if n % 2 == 0 else [-1.0, float(n)]) for n in range(3000)]
    actual = search_neighbours(spark, tmp_path, rows, 3, shard_rows=500)
    assert actual[0] == [(2, 1.0), (4, 1.0), (6, 1.0)]
    assert actual[2950] == [(0, 1.0), (2, 1.0), (4, 1.0)]


def test_handles_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [3e-300, 4e-300]),
        (2, [3e-300, 4e-300]),
        (3, [0.0, -2.0]),
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    assert search_neighbours(spark, tmp_path, rows, 5, "true") == {
        1: [(2, pytest.approx(0.6)), (3, 0.0)],
        2: [(1, pytest.approx(0.6)), (3, pytest.approx(-0.8))],
        3: [(1, 0.0), (2, pytest.approx(-0.8))],
    }


def generate_unit_vectors(count: int) -> np.ndarray:
    vectors = np.random.default_rng(count).normal(size=(count, 8)).astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("count", [1, 2, 13, 2000])
def test_each_layer_is_connected_without_self_loops_or_duplicate_edges(count):
    for layer in hnsw.split_layers(
        hnsw.build_graph(generate_unit_vectors(count), 6, 24), count, 6
    ):
        adjacency = [
            [neighbour for neighbour in row if neighbour >= 0] for row in layer.tolist()
        ]
        assert all(
            len({node, *row}) == len(row) + 1 for node, row in enumerate(adjacency)
        )
        visited, frontier = set(), {0}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - visited
        assert visited == set(range(len(layer)))


def test_average_comparisons_per_insert_are_bounded(monkeypatch):
    comparison_counts = []
    original_scores = hnsw._scores

    def spy_scores(vectors, nodes, query_vectors):
        comparison_counts.append((nodes >= 0).sum())
        return original_scores(vectors, nodes, query_vectors)

    monkeypatch.setattr(hnsw, "_scores", spy_scores)
    hnsw.build_graph(generate_unit_vectors(10_000), 6, 24)
    assert sum(comparison_counts) / 10_000 < 500
