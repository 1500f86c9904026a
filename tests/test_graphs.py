"""Test convoys, connected components, shortest paths and routes against brute-force results."""

import itertools
import random
from collections import defaultdict

import pytest

from gantryflow.operators import convoys, graphs, network, routing
from tests.builders import at, make_trip_sightings
from tests.compare import collect_sorted_tuples

PASSAGES_SCHEMA = (
    "plate bigint, entry_gate bigint, entered_at timestamp, exited_at timestamp"
)


def make_passage_table(tables, passages: list[tuple]):
    rows = [
        (plate, gate, at(entered), at(exited))
        for plate, gate, entered, exited in passages
    ]
    return tables.of(PASSAGES_SCHEMA, rows)


@pytest.mark.parametrize("crowd_size", [0, 3, convoys.HOT_CELL_THRESHOLD])
def test_convoy_pairs_match_brute_force_for_any_hot_cell_threshold(tables, crowd_size):
    rng = random.Random(1)
    passages = [
        (plate, gate, start + rng.randint(5, 10), start + 300 + rng.randint(1, 5))
        for plate, gate, lap in itertools.product(range(25), range(5), range(2))
        for start in [10_000 * lap + 400 * gate]
        if rng.random() < 0.7
    ]
    shared_gates = defaultdict(list)
    for a, b in itertools.combinations(passages, 2):
        if (
            a[0] != b[0]
            and a[1] == b[1]
            and max(abs(a[2] - b[2]), abs(a[3] - b[3])) <= 2
        ):
            shared_gates[a[0], b[0]].append(a[1])
    expected = [
        (*pair, len(set(gates)), len(gates))
        for pair, gates in sorted(shared_gates.items())
    ]

    pairs_df = convoys.convoy_pairs(
        make_passage_table(tables, passages), crowd_size=crowd_size
    )
    assert [row[:4] for row in collect_sorted_tuples(pairs_df)] == [
        row for row in expected if row[2] >= 3
    ]


def test_hot_cell_with_identical_timestamps_avoids_quadratic_join(tables):
    # Self-joining these passages would produce 1.8 billion pairs.
    hot_cell_rows = [(plate, 1, 0, 300) for plate in range(60_000)]
    convoy_rows = [
        (plate, gate, 300 * gate, 300 * gate + 200)
        for plate in (7, 8)
        for gate in (2, 3)
    ]
    pairs_df = convoys.convoy_pairs(
        make_passage_table(tables, hot_cell_rows + convoy_rows)
    )
    assert collect_sorted_tuples(pairs_df) == [(7, 8, 3, 3, at(0), at(1100))]


def test_link_count_is_linear_for_identical_passages(tables):
    def make_passages(plate: int, delay: int, num_segments: int) -> list[tuple]:
        return [
            (plate, n, 300 * n + delay, 300 * (n + 1) + delay)
            for n in range(num_segments)
        ]

    fleet = [
        passage for plate in range(10, 20_010) for passage in make_passages(plate, 0, 3)
    ]
    follower = make_passages(1, 2, 3)
    short_trips = make_passages(2, 0, 2) + make_passages(3, 0, 2)
    links_df = convoys.convoy_links(
        make_passage_table(tables, fleet + follower + short_trips)
    )
    assert links_df.count() == 20_000
    assert set(
        collect_sorted_tuples(
            convoys.convoy_groups(links_df), "convoy_id", "convoy_size"
        )
    ) == {(1, 20_001)}


def test_link_count_is_linear_for_jittered_passages(tables):
    rng = random.Random(1)
    fleet = [
        (plate, gate, times[gate], times[gate + 1])
        for plate in range(20_000)
        for times in [[301 * gate + rng.randint(0, 1) for gate in range(6)]]
        for gate in range(5)
    ]
    assert convoys.convoy_links(make_passage_table(tables, fleet)).count() == 19_999


@pytest.mark.parametrize("crowd_size", [2, convoys.HOT_CELL_THRESHOLD])
def test_sparse_links_produce_same_convoys_as_all_pairs(tables, crowd_size):
    rng = random.Random(2)
    passages = [
        (plate, gate, start + rng.randint(0, 3), start + 300 + rng.randint(0, 3))
        for plate, gate in itertools.product(range(120), range(4))
        for start in [400 * gate + 3 * (plate // 8)]
        if rng.random() < 0.85
    ]
    passages_df = make_passage_table(tables, passages)
    expected = collect_sorted_tuples(
        convoys.convoy_groups(convoys.convoy_pairs(passages_df))
    )
    links_df = convoys.convoy_links(passages_df, crowd_size=crowd_size)
    assert collect_sorted_tuples(convoys.convoy_groups(links_df)) == expected
    assert len({convoy_id for _, convoy_id, _ in expected}) > 5


def test_convoy_groups_handle_chain_star_and_single_edge_components(tables):
    chain = random.Random(1).sample(range(300), 300)
    star_edges = [(1500, plate) for plate in range(1000, 1400)]
    edges = [*itertools.pairwise(chain), *star_edges, (-5, 2**62)]
    groups_df = convoys.convoy_groups(
        tables.of("plate_a bigint, plate_b bigint", edges)
    )

    convoy_members = [[-5, 2**62], chain, [*range(1000, 1400), 1500]]
    expected = [
        (plate, min(plates), len(plates))
        for plates in convoy_members
        for plate in plates
    ]
    assert collect_sorted_tuples(groups_df) == sorted(expected)


def test_shortest_paths_match_floyd_warshall(tables):
    rng, nodes = random.Random(1), range(24)
    costs = {(node, node + 1): 1.0 for node in nodes[:-1]}
    costs |= {tuple(rng.sample(nodes, 2)): float(rng.randint(2, 12)) for _ in range(12)}
    shortest = {edge: (cost, 1) for edge, cost in costs.items()}
    for via, source, target in itertools.product(nodes, repeat=3):
        if source != target and (source, via) in shortest and (via, target) in shortest:
            candidate = tuple(
                map(sum, zip(shortest[source, via], shortest[via, target], strict=True))
            )
            shortest[source, target] = min(
                candidate, shortest.get((source, target), candidate)
            )

    edges = [(*edge, cost) for edge, cost in costs.items()]
    paths_df = graphs.shortest_paths(
        tables.of("source bigint, target bigint, cost double", edges)
    )
    assert collect_sorted_tuples(paths_df) == sorted(
        (*endpoints, *path) for endpoints, path in shortest.items()
    )


def test_routes_traverse_long_cycle_only_once(tables):
    num_gates = 37
    ring_df = tables.segments(
        [(gate, (gate + 1) % num_gates, 2.0) for gate in range(num_gates)]
    )
    expected = [
        (gate, (gate + hops) % num_gates, hops, 2.0 * hops)
        for gate in range(num_gates)
        for hops in range(1, num_gates)
    ]
    assert collect_sorted_tuples(network.routes(ring_df)) == sorted(expected)


def test_interpolates_all_missed_gates_on_long_route(tables):
    segments_df = tables.segments([(gate, gate + 1, 2.0) for gate in range(400)])
    missed_df = routing.interpolate_missed_gates(
        tables.sightings(make_trip_sightings(7, 0, (0, 400), each_s=24_000)),
        segments_df,
    )
    assert collect_sorted_tuples(missed_df, "missed_gate", "offset_s") == [
        (n, 60.0 * n) for n in range(1, 400)
    ]
