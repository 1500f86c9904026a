"""Test that incident detection and plate recovery find injected faults with few false positives."""

import random

import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from gantryflow.models.incidents import detect_incidents
from gantryflow.models.plate_recovery import recover_plates, merge_recovered_reads
from gantryflow.operators.passages import passages
from gantryflow.plans.inputs import load_segments, load_sightings
from tests.builders import DAY_S, at, make_trip_sightings, make_sighting
from tests.compare import to_pandas, collect_sorted_tuples

HOUR_S = 3600
JAM_INTERVAL = range(2 * DAY_S + 14 * HOUR_S, 2 * DAY_S + 15 * HOUR_S)
OUTAGE_INTERVAL = range(8 * DAY_S + 10 * HOUR_S, 8 * DAY_S + 13 * HOUR_S)
CLOCK_SKEW_INTERVAL = range(10 * DAY_S, 11 * DAY_S)


@pytest.fixture(scope="module")
def events(tables):
    """Detect events in two synthetic weeks with a weekday rush hour and one fault of each kind."""
    rng, rows = random.Random(1), []
    for plate, second in enumerate(range(0, 14 * DAY_S, 90)):
        for gate in range(1, 6):
            if gate != 5 or second not in OUTAGE_INTERVAL:
                clock_skew_s = 120 if gate == 4 and second in CLOCK_SKEW_INTERVAL else 0
                rows.append(make_sighting(plate, gate, second + clock_skew_s))
            is_rush_hour = (
                gate == 1 and second // HOUR_S % 24 == 8 and second // DAY_S % 7 < 5
            )
            slowdown_factor = (
                3 if gate == 2 and second in JAM_INTERVAL else 2 if is_rush_hour else 1
            )
            second += slowdown_factor * rng.randint(270, 330)
    rows_in_range = [row for row in rows if at(HOUR_S) <= row[3] < at(14 * DAY_S)]
    return to_pandas(
        detect_incidents(tables.sightings(rows_in_range), tables.segments())
    )


def assert_covers(event, expected_interval: range) -> None:
    assert abs(event.started_at - at(expected_interval.start)).total_seconds() <= 1200
    assert abs(event.ended_at - at(expected_interval.stop)).total_seconds() <= 1200


def test_traffic_jam_is_the_only_incident(events):
    (incident,) = events[events.kind == "incident"].itertuples()
    assert incident.entry_gate == 2
    assert incident.travel_s > 2 * incident.normal_travel_s
    assert_covers(incident, JAM_INTERVAL)


def test_classifies_recurring_slowdown_as_rush_hour(events):
    rush_hours = events[events.kind == "rush_hour"]
    assert len(rush_hours) == 10
    assert set(rush_hours.entry_gate) == {1}
    assert set(rush_hours.started_at.dt.hour) == {8}


def test_classifies_camera_outages_and_clock_faults(events):
    (outage,) = events[events.kind == "camera_outage"].itertuples()
    assert outage.gate == 5
    assert_covers(outage, OUTAGE_INTERVAL)

    clock_faults = events[events.kind == "clock_fault"]
    assert sorted(clock_faults.entry_gate) == [3, 4]
    for fault in clock_faults.itertuples():
        assert_covers(fault, CLOCK_SKEW_INTERVAL)


def test_lorry_heavy_day_in_sparse_traffic_is_not_a_clock_fault(tables):
    def get_travel_s(day: int, hour: int) -> int:
        is_lorry = hour % 3 > 0 if day == 2 else hour % 6 == 0
        return (420 if is_lorry else 300) + (120 if day == 4 else 0)

    day_hours = [divmod(hour_index, 24) for hour_index in range(7 * 24)]
    rows = [
        row
        for plate, (day, hour) in enumerate(day_hours)
        for row in make_trip_sightings(
            plate, day * DAY_S + hour * HOUR_S, (1, 2), get_travel_s(day, hour)
        )
    ]
    events = detect_incidents(tables.sightings(rows), tables.segments())
    assert collect_sorted_tuples(events, "kind", "started_at") == [
        ("clock_fault", at(4 * DAY_S))
    ]


def test_recovers_plates_for_each_defect_type(tables):
    placeholder_reads = [
        make_sighting(777, 1 + second % 2, 50_000 + second) for second in range(40)
    ]
    rows = [
        *placeholder_reads,
        *[
            row
            for plate in range(1, 6)
            for row in make_trip_sightings(plate, plate * 1000, (1, 3), 600)
        ],
        make_sighting(None, 2, 1302),
        make_sighting(777, 2, 2300, country=None),
        make_sighting(999, 2, 3295, country=" t "),
        # Neither matches: one has a different country, one is too far from plate 5's expected time.
        make_sighting(None, 2, 4300, country="KV"),
        make_sighting(None, 2, 5400),
    ]
    recovered = recover_plates(tables.sightings(rows), tables.segments())
    assert collect_sorted_tuples(
        recovered, "plate", "read_as", "defect", "seen_at", "error_s"
    ) == [
        (1, None, "no_plate", at(1302), 2),
        (2, 777, "placeholder", at(2300), 0),
        (3, 999, "seen_once", at(3295), 5),
    ]


def test_recovers_all_unreadable_plates_with_the_same_timestamp(tables):
    vehicles = [(1, 1.0, "T", 0), (2, 2.0, "KV", 0), (3, 2.0, "T", 0), (4, 3.0, "T", 2)]
    rows = [
        make_sighting(observed_plate, gate, second, lane, country)
        for plate, lane, country, delay in vehicles
        for observed_plate, gate, second in [
            (plate, 1, delay),
            (None, 2, 300),
            (plate, 3, 600 + delay),
        ]
    ]
    recovered = recover_plates(tables.sightings(rows), tables.segments())
    assert collect_sorted_tuples(recovered, "plate", "seen_at") == [
        (plate, at(300)) for plate in (1, 2, 3, 4)
    ]


def test_recovered_reads_restore_missing_passages(tables):
    sightings = tables.sightings(
        [*make_trip_sightings(7, 0, (1, 3), 600), make_sighting(None, 2, 302)]
    )
    recovered = recover_plates(sightings, tables.segments())
    repaired = passages(
        merge_recovered_reads(sightings, recovered, min_confidence=0.9),
        tables.segments(),
    )
    assert collect_sorted_tuples(repaired, "plate", "entry_gate", "travel_s") == [
        (7, 1, 302),
        (7, 2, 298),
    ]


def test_recovers_plates_in_the_reverse_direction(tables):
    sightings = tables.sightings(
        [*make_trip_sightings(7, 0, (3, 1), 600), make_sighting(None, 2, 450)]
    )
    recovered = recover_plates(sightings, tables.segments([(1, 2, 5.0), (2, 3, 15.0)]))
    assert collect_sorted_tuples(recovered, "plate", "gate", "error_s") == [(7, 2, 0)]


def test_ambiguous_match_lowers_confidence(tables):
    unambiguous_rows = [
        *make_trip_sightings(1, 0, (1, 3), 600),
        make_sighting(None, 2, 300),
    ]
    candidate_rows = make_trip_sightings(2, 5000, (1, 3), 600) + make_trip_sightings(
        3, 5001, (1, 3), 600
    )
    ambiguous_rows = [*candidate_rows, make_sighting(None, 2, 5300)]
    recovered = recover_plates(
        tables.sightings(unambiguous_rows + ambiguous_rows), tables.segments()
    )
    confidence = dict(collect_sorted_tuples(recovered, "plate", "confidence"))
    assert confidence.keys() == {1, 2}
    assert confidence[1] > 0.95 > 0.6 > confidence[2]


def test_recovers_masked_plates_in_recorded_traffic(spark, medium_dir):
    sightings = load_sightings(spark, medium_dir)
    is_masked = pmod(xxhash64("plate", "gate", "seen_at"), lit(25)) == 0
    masked_sightings = sightings.withColumn("plate", when(~is_masked, col("plate")))
    ground_truth = to_pandas(
        sightings.where(is_masked)
        .select("plate", "gate", "seen_at")
        .dropna()
        .distinct()
    )

    recovered = to_pandas(
        recover_plates(masked_sightings, load_segments(spark, medium_dir))
    )
    scored = recovered[recovered.defect == "no_plate"].merge(
        ground_truth, on=["gate", "seen_at"]
    )
    # Reads that originally held the unreadable-plate placeholder have no ground truth.
    scored = scored[scored.plate_y != ground_truth.plate.mode()[0]]
    assert (scored.plate_x == scored.plate_y).mean() > 0.95
    assert len(scored) > 0.3 * len(ground_truth)
