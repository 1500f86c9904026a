"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard.

Nodes are unit vectors in random order, so each layer can simply be a prefix of the layer below.
The graph is stored as one flat adjacency array, bottom layer first, with a fixed number of
neighbours per node, padded with -1. A node is inserted by searching the graph built so far for its
neighbours. Insertions run in batches that grow with the graph (Manohar et al., 2024).
"""

import numpy as np

_NONE = -1
_OPEN, _CLOSED = 1, 2
_NODES_AT_ONCE = 256
_EXPANDED_AT_ONCE = 8
_VALUES_AT_ONCE = 1 << 17
# Nodes in the same batch cannot find each other, so limit a batch to a small fraction of the
# nodes already inserted.
_BATCH_SHARE = 1 / 8


def build_graph(vectors: np.ndarray, links: int, ef_construction: int) -> np.ndarray:
    """Build the flat adjacency array.

    Each node selects ``links`` neighbours from the ``ef_construction`` nearest candidates found.
    """
    layers: list[np.ndarray] = []
    upper_layer = np.full((1, links), _NONE)
    for size, max_degree in reversed(_layer_shapes(len(vectors), links)):
        # Initialize this layer's first nodes with their links from the layer above.
        layer, num_inserted = np.full((size, max_degree), _NONE, "<i4"), len(
            upper_layer
        )
        layer[:num_inserted, :links] = upper_layer
        layers.insert(0, layer)
        while num_inserted < size:
            batch = np.arange(
                num_inserted,
                min(size, num_inserted + 1 + int(num_inserted * _BATCH_SHARE)),
            )
            for nodes in _split_batches(batch):
                candidates = _search_layers(
                    vectors, layers, vectors[nodes], max(ef_construction, links)
                )
                layer[nodes, :links] = _select_diverse_neighbours(
                    vectors, nodes, candidates, links
                )
            _add_reverse_links(vectors, layer, batch)
            num_inserted += len(batch)
        upper_layer = layer
    return np.concatenate([layer.ravel() for layer in layers])


def search_graph(
    vectors: np.ndarray, graph: np.ndarray, links: int, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the ``beam`` approximate nearest neighbours of each query, padded with -1."""
    return _search_layers(
        vectors, split_layers(graph, len(vectors), links), queries, beam
    )


def split_layers(graph: np.ndarray, nodes: int, links: int) -> list[np.ndarray]:
    """Split a flat adjacency array into layers, bottom first, each with one row per node."""
    layers, offset = [], 0
    for size, max_degree in _layer_shapes(nodes, links):
        layers.append(
            graph[offset : offset + size * max_degree].reshape(size, max_degree)
        )
        offset += size * max_degree
    return layers


def _layer_shapes(nodes: int, links: int) -> list[tuple[int, int]]:
    """Return the node count and maximum degree of each layer."""
    shapes = [(nodes, 2 * links)]
    while (nodes := nodes // links) > 1:
        shapes.append((nodes, links))
    return shapes


def _split_batches(nodes: np.ndarray) -> list[np.ndarray]:
    return [
        nodes[start : start + _NODES_AT_ONCE]
        for start in range(0, len(nodes), _NODES_AT_ONCE)
    ]


def _add_reverse_links(
    vectors: np.ndarray, layer: np.ndarray, batch: np.ndarray
) -> None:
    """Add reverse links for a batch of new nodes, pruning neighbour lists that overflow."""
    max_degree = layer.shape[1]
    # Order by rank, so that a node with many incoming links considers the nearest ones first.
    ranks, rows = np.nonzero(layer[batch].T != _NONE)
    neighbours = layer[batch[rows], ranks]
    order = np.argsort(neighbours, kind="stable")
    sources = batch[rows[order]]
    targets, group_starts, target_rows = np.unique(
        neighbours[order], return_index=True, return_inverse=True
    )

    candidates = np.hstack(
        [layer[targets], np.full((len(targets), max_degree), _NONE, layer.dtype)]
    )
    slots = (
        np.arange(len(sources))
        + ((candidates != _NONE).sum(axis=1) - group_starts)[target_rows]
    )
    in_bounds = slots < candidates.shape[1]
    candidates[target_rows[in_bounds], slots[in_bounds]] = sources[in_bounds]
    layer[targets] = candidates[:, :max_degree]
    for overflow_rows in _split_batches(
        np.flatnonzero(candidates[:, max_degree] != _NONE)
    ):
        max_candidates = (candidates[overflow_rows] != _NONE).sum(axis=1).max()
        layer[targets[overflow_rows]] = _select_diverse_neighbours(
            vectors,
            targets[overflow_rows],
            candidates[overflow_rows, :max_candidates],
            max_degree,
        )


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select ``count`` neighbours from each node's candidates, nearest first.

    Candidates that are closer to an already selected neighbour than to the node are ranked last,
    which preserves links between clusters.
    """
    candidates = _unpack_node_ids(
        np.sort(_pack_sort_keys(vectors, candidates, vectors[nodes]))
    )
    candidate_vectors = vectors.take(candidates, axis=0)
    transposed = candidate_vectors.transpose(0, 2, 1)
    occludes = candidate_vectors @ transposed > vectors[nodes][:, None] @ transposed
    is_pruned = candidates == _NONE
    for rank in range(candidates.shape[1] - 1):
        selected_rows = np.flatnonzero(~is_pruned[:, rank])
        is_pruned[selected_rows, rank + 1 :] |= occludes[
            selected_rows, rank, rank + 1 :
        ]
    order = np.argsort(is_pruned, kind="stable")
    return np.take_along_axis(candidates, order[:, :count], axis=1)


def _search_layers(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int
) -> np.ndarray:
    """Greedily descend the upper layers to find entry points, then beam-search the bottom layer."""
    entry_points = np.zeros(len(queries), np.int32)
    for layer in reversed(layers[1:]):
        entry_points = _search_layer(vectors, layer, queries, entry_points, 1)[:, 0]
    return _search_layer(vectors, layers[0], queries, entry_points, beam)


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a best-first search, expanding each query's nearest open nodes until none remain."""
    nodes = np.full((len(queries), beam), _NONE, np.int32)
    nodes[:, 0] = entry_points
    best_keys = _pack_sort_keys(vectors, nodes, queries)
    # One row of visit states per query. The first slot of each row absorbs writes for padding.
    visit_states = np.zeros(len(queries) * (len(layer) + 1), np.uint8)
    row_offsets = np.arange(1, len(visit_states), len(layer) + 1)[:, None]
    visit_states[row_offsets + nodes[:, :1]] = _OPEN
    active = np.arange(len(queries))
    while len(active):
        nodes = _unpack_node_ids(best_keys[active])
        is_open = (visit_states.take(row_offsets[active] + nodes) == _OPEN) & (
            nodes != _NONE
        )
        nearest = np.argsort(~is_open, kind="stable")[:, :_EXPANDED_AT_ONCE]
        expanded = np.take_along_axis(np.where(is_open, nodes, _NONE), nearest, axis=1)
        has_open_nodes = expanded[:, 0] != _NONE
        active = active[has_open_nodes]
        expanded = expanded[has_open_nodes]
        visit_states[row_offsets[active] + expanded] = _CLOSED

        neighbours = layer.take(expanded, axis=0)
        neighbours[expanded == _NONE] = _NONE
        neighbours = neighbours.reshape(len(active), expanded.shape[1] * layer.shape[1])
        neighbours = _deduplicate_nodes(
            np.where(
                visit_states.take(row_offsets[active] + neighbours), _NONE, neighbours
            )
        )
        visit_states[row_offsets[active] + neighbours] = _OPEN
        merged_keys = np.hstack(
            [best_keys[active], _pack_sort_keys(vectors, neighbours, queries[active])]
        )
        best_keys[active] = np.sort(merged_keys)[:, :beam]
    return _unpack_node_ids(best_keys)


def _pack_sort_keys(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Pack distance and node id into one int64, which sorts much faster than separate arrays.

    This works because the bit patterns of positive floats sort in numeric order.
    """
    distances = (np.float32(2) - _scores(vectors, nodes, queries)).view(np.int32)
    return (distances.astype(np.int64) << 32) | nodes.view(np.uint32)


def _unpack_node_ids(sort_keys: np.ndarray) -> np.ndarray:
    return sort_keys.astype(np.int32)


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    """Sort each row, drop columns that are all padding, and replace duplicates with padding."""
    nodes = np.sort(nodes)
    nodes = nodes[:, (nodes != _NONE).any(axis=0)]
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = _NONE
    return nodes


def _scores(vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the similarity of each query to each node in its row, or ``-inf`` for padding."""
    scores = np.empty((*nodes.shape, 1), np.float32)
    batch_size = _VALUES_AT_ONCE // (nodes.shape[1] * vectors.shape[1] + 1) + 1
    for start in range(0, len(nodes), batch_size):
        rows = slice(start, start + batch_size)
        np.matmul(
            vectors.take(nodes[rows], axis=0), queries[rows, :, None], out=scores[rows]
        )
    return np.where(nodes == _NONE, -np.inf, scores[:, :, 0])
