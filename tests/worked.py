"""Helpers for small, hand-computed test cases covering each query's ties, nulls and boundaries.

All data is synthetic. Segments are 10 km long, so a travel time of 300 seconds equals 120 km/h.
"""

from typing import NamedTuple

from tests.builders import DAY_S, at, make_trip_sightings, make_sighting

ONE_SEGMENT = [(1, 2, 10.0)]
TWO_SEGMENTS = [(1, 2, 10.0), (2, 3, 10.0)]
MON, TUE, WED = (at(day * DAY_S).date() for day in range(3))
NO_SEGMENT = (None, None, None)


class QueryCase(NamedTuple):
    """A query's input tables and the rows expected after filtering its result by ``where``."""

    tables: dict[str, list[tuple]]
    expected: list[tuple]
    where: str = "true"


def seen(*rows: tuple, segments: list[tuple] = ONE_SEGMENT) -> dict[str, list[tuple]]:
    return {"sightings": list(rows), "segments": segments}


def reads(*rows: tuple, segments: list[tuple] = ONE_SEGMENT) -> dict[str, list[tuple]]:
    return seen(*(make_sighting(*row) for row in rows), segments=segments)


def make_passage_inputs(*passages: tuple[int, int, int]) -> dict[str, list[tuple]]:
    """Build inputs for passages from gate 1 to 2, given as (plate, entry second, travel seconds)."""
    return seen(
        *(
            row
            for plate, entry_s, travel_s in passages
            for row in make_trip_sightings(plate, entry_s, (1, 2), travel_s)
        )
    )


def make_sighting_feed_inputs(*payloads: str) -> dict[str, list[tuple]]:
    messages = [(n, payload, at(n)) for n, payload in enumerate(payloads, 1)]
    return {"sighting_messages": messages, "segments": TWO_SEGMENTS}


def make_pair_feed_inputs(
    *messages: tuple[str | None, float, str]
) -> dict[str, list[tuple]]:
    """Build the pair messages table from (payload, arrival second, batch key) tuples."""
    numbered = enumerate(messages, 1)
    return {
        "pair_messages": [
            (n, payload, at(arrival_s), batch_key)
            for n, (payload, arrival_s, batch_key) in numbered
        ]
    }


def window(start_s: int) -> tuple:
    return at(start_s), at(start_s + 1200)
