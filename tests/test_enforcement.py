"""Test that offences use only reliable speeds, and that bad lengths and short windows are detected."""

from gantryflow.operators import enforcement
from gantryflow.operators.passages import (
    passages,
    strict_pairs,
    compute_window_coverage,
)
from tests.builders import DAY_S, at, make_trip_sightings, make_sighting
from tests.compare import collect_sorted_tuples


def test_offences_require_reliable_measurements(tables):
    normal_traffic = [
        row
        for n in range(30)
        for row in make_trip_sightings(100 + n, 1000 * n, (1, 2, 3))
    ]
    clock_skewed = [
        row
        for n in range(5)
        for row in make_trip_sightings(200 + n, DAY_S + n, (1, 2), 200)
    ]
    within_tolerance = make_trip_sightings(1, 0, (1, 2), 270)
    impossible_speed = make_trip_sightings(2, 0, (1, 2), 100)
    cloned_plate = [*make_trip_sightings(3, 0, (1, 2), 200), make_sighting(3, 5, 210)]
    repeat_speeder = [*make_trip_sightings(4, 0, (1, 2), 250), make_sighting(4, 3, 450)]
    rows = (
        normal_traffic
        + clock_skewed
        + within_tolerance
        + impossible_speed
        + cloned_plate
        + repeat_speeder
    )

    offences = enforcement.speeding_offences(tables.sightings(rows), tables.segments())
    assert collect_sorted_tuples(offences) == [
        (4, at(0).date(), 2, 180.0, 171.0, at(450), 2, 3)
    ]


def test_small_clock_skew_causes_no_false_offences(tables):
    normal_traffic = [
        row
        for n in range(30)
        for row in make_trip_sightings(100 + n, 1000 * n, (1, 2), 750)
    ]
    within_limit = [
        row
        for n in range(5)
        for row in make_trip_sightings(200 + n, DAY_S + 1000 * n, (1, 2), 650)
    ]
    speeder = make_trip_sightings(7, DAY_S, (1, 2), 400)
    sightings = tables.sightings(normal_traffic + within_limit + speeder)
    offences = enforcement.speeding_offences(sightings, tables.segments([(1, 2, 25.0)]))
    assert collect_sorted_tuples(offences, "plate", "speed_kmh", "charged_kmh") == [
        (7, 225.0, 171.0)
    ]


def test_flags_a_mistyped_segment_length(tables):
    mistyped_segments = tables.segments(
        [(1, 2, 10.0), (2, 3, 1.0), (3, 4, 10.0), (4, 5, 10.5)]
    )
    passages_df = passages(
        tables.sightings(make_trip_sightings(7, 0, range(1, 6), 400)), mistyped_segments
    )
    length_checks = enforcement.check_segment_lengths(passages_df, mistyped_segments)
    assert collect_sorted_tuples(
        length_checks.filter("suspect"), "entry_gate", "implied_km"
    ) == [(2, 10.0)]


def test_slow_passage_is_covered_only_if_a_window_contains_it(tables):
    rows = make_trip_sightings(1, 0, (1, 2), 900) + make_trip_sightings(
        2, 500, (1, 2), 900
    )
    coverage = compute_window_coverage(
        strict_pairs(tables.sightings(rows), tables.segments())
    )
    assert dict(collect_sorted_tuples(coverage, "window_minutes", "caught")) == {
        10: 0,
        20: 1,
        30: 2,
        60: 2,
    }
