"""Randomly generated test tables with many ties, boundary cases and malformed records.

All data is synthetic, including the corrupted records.
"""

import datetime as dt
import itertools
import random

from gantryflow.functions.records import BYTE_ORDER_MARK
from tests.builders import DAY_S, at

SEGMENTS = [
    *[(1, 2, 6.5), (2, 3, 0.5), (3, 4, 12.25), (4, 5, 43.0), (5, 6, 8.48)],
    # A second segment into gate 3, a cycle with an inbound branch, a self-loop, two zero-length
    # segments and one segment without traffic.
    (7, 3, 9.0),
    *[(10, 11, 5.0), (11, 12, 5.0), (12, 10, 5.0), (9, 10, 2.0)],
    (15, 15, 1.0),
    *[(20, 21, 0.0), (21, 22, 0.0)],
    (30, 31, 3.0),
]
_NEXT_GATE = {entry_gate: exit_gate for entry_gate, exit_gate, _ in SEGMENTS}
_GATES = [1, 1, 1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12, 15, 20, 21, 22, 99]
_PLATES = [*range(1, 30), 0, 2**40, 10**18 - 1]
_HOT_PLATE = 777
_TIME_GAPS_S = [
    *[0, 1, 2, 3, 4, 59, 60, 180, 180, 181, 300, 300, 599, 600],
    *[1198, 1199, 1199, 1200, 2399, 2400, 15000],
]
_ARRIVAL_LAGS_S = [0, 0, 0.25, 2, -30, 60, 61, 1200, 1200.001, 1201, 4000, 2 * DAY_S]
_COUNTRIES = [
    "T",
    "T",
    "t",
    " kv ",
    "KV",
    "",
    " ",
    "??",
    "Ž",
    "ＫＶ",
    "ABCD",
    "\tT",
    "😀",
    None,
]
_HEADERS = [
    "plate,gate,lane,seen_at,country",
    f"{BYTE_ORDER_MARK}Varco, TARGA ,note,timestamp,nazione\r",
    "gate,varco,plate,seen_at,seen_at",
    "plate,gate,lane",
    None,
]
_BAD_FIELDS = [
    *[
        "",
        " 7",
        "+7",
        "-7",
        "7.",
        ".5",
        "1e3",
        "٧",
        "1" * 19,
        "007",
        "n/a",
        '"7"',
        "plate",
    ],
    *[
        "2024-02-30 10:00:00",
        "2024-3-4 1:2:3",
        "2024-03-04 24:00:00",
        "2024-03-04T10:00:00",
    ],
    *[
        "2024-03-04 10:00:60",
        "2024-03-04",
        "24:00:00",
        "1:2:3",
        "123:04:056",
        "😀1:2:3😀",
    ],
]


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "segments": SEGMENTS,
        "sightings": _generate_sightings(rng),
        "sighting_messages": _generate_messages(
            rng, [(row[:5], row[5]) for row in _generate_sightings(rng)]
        ),
        "pair_messages": [
            (*row, _make_batch_key(row[0]))
            for row in _generate_messages(rng, _generate_pairs(rng))
        ],
        "raw_day_lines": _generate_lines(rng, ";", str),
        "day_lines": _generate_lines(rng, ",", lambda timestamp: timestamp.time()),
        "segment_sheets": _generate_segment_sheet(rng),
    }


def _start(rng: random.Random) -> int:
    """Return a random offset in seconds near a slot, hour, time block or day boundary."""
    boundary_s = rng.randrange(9) * DAY_S + rng.choice(
        [0, 0, 600, 3600, 4 * 3600, 8 * 3600]
    )
    return boundary_s - rng.choice([0, 1, 2, 3, 180, 600, 1199, 1200, 1500])


def _generate_sightings(rng: random.Random) -> list[tuple]:
    reads = []
    for _ in range(260):
        plate = _HOT_PLATE if rng.random() < 0.3 else rng.choice(_PLATES)
        gate, offset_s = rng.choice(_GATES), _start(rng)
        for _ in range(rng.randint(1, 7)):
            reads.append((plate, gate, offset_s))
            offset_s += rng.choice(_TIME_GAPS_S)
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3])):
                gate = _NEXT_GATE.get(gate) or rng.choice(_GATES)
    # Add convoys in which only adjacent vehicles are close in time, and a daily commuter.
    for convoy in range(4):
        start_s = _start(rng)
        for position in range(5):
            times = [
                start_s + 200 * hop + position + rng.randint(0, 2) for hop in range(6)
            ]
            reads += [
                (1000 + 10 * convoy + position, hop + 1, t)
                for hop, t in enumerate(times)
            ]
    reads += [
        (2000, gate, day * DAY_S + 200 * gate) for day in range(6) for gate in (1, 2, 3)
    ]
    reads += rng.choices(reads, k=200)

    def maybe_null(value):
        return None if rng.random() < 0.02 else value

    rows = [
        (
            maybe_null(plate),
            maybe_null(gate),
            rng.choice([1.0, 1.0, 2.0, 0.0, None]),
            maybe_null(at(offset_s)),
            rng.choice(_COUNTRIES),
            at(offset_s + rng.choice(_ARRIVAL_LAGS_S)),
        )
        for plate, gate, offset_s in reads
    ]
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _generate_pairs(rng: random.Random) -> list[tuple]:
    pairs = []
    for _ in range(300):
        entry_gate, exit_gate, length_km = rng.choice(SEGMENTS[:4])
        plate = rng.choice(_PLATES[:8])
        first_seen_s = _start(rng)
        last_seen_s = first_seen_s + rng.choice([*_TIME_GAPS_S, -1, -200, -5000])
        for _ in range(rng.randint(1, 4)):
            fields = (
                plate,
                entry_gate,
                rng.choice([exit_gate] * 9 + [99]),
                rng.choice([length_km] * 3 + [2.5]),
                at(first_seen_s),
                at(last_seen_s),
                rng.choice([1, 2, 2, 2, 3]),
            )
            pairs.append((fields, at(last_seen_s + rng.choice(_ARRIVAL_LAGS_S))))
    return pairs


def _generate_record(rng: random.Random, fields: tuple, separator: str) -> str:
    field_strings = ["" if value is None else str(value) for value in fields]
    if rng.random() < 0.12:
        field_strings[rng.randrange(len(field_strings))] = rng.choice(_BAD_FIELDS)
    record = separator.join(field_strings)
    corrupted_records = [
        "",
        "\r",
        record + "\r",
        record + "\r\r",
        BYTE_ORDER_MARK + record,
        2 * BYTE_ORDER_MARK + record,
        record + separator + "retry",
        record.replace(separator, "", 1),
        record.replace(separator, "|"),
        record[: rng.randrange(len(record))],
    ]
    return rng.choice(corrupted_records) if rng.random() < 0.1 else record


def _generate_messages(rng: random.Random, events: list[tuple]) -> list[tuple]:
    rows = []
    msg_ids = rng.sample(range(10**6), len(events))
    for msg_id, (fields, received_at) in zip(msg_ids, events, strict=True):
        payload = _generate_record(rng, fields, ",").encode()
        if rng.random() < 0.03:
            payload = rng.choice(
                [None, payload + b"\xff", payload + b"\n", b"\xed\xa0\x80"]
            )
        rows.append((msg_id, payload, received_at))
    return rows


def _make_batch_key(msg_id: int) -> str | None:
    return str(msg_id % 200) if msg_id % 200 else None


def _generate_lines(rng: random.Random, separator: str, format_time) -> list[tuple]:
    header = separator.join(["plate", "gate", "lane", "seen_at", "country"])
    lines = [
        ("a/1.01.2024.csv", header),
        ("a/1.01.2024.csv", BYTE_ORDER_MARK + header + "\r"),
    ]
    for plate, gate, lane, seen_at, country, received_at in _generate_sightings(rng):
        day = (seen_at or received_at) + dt.timedelta(
            days=rng.choice([0] * 18 + [-1, 1])
        )
        valid_paths = [
            f"a/{day:%d.%m.%Y}.csv",
            f"b/9.9.2020/{day.day}.{day.month}.{day.year}_cleaned.csv",
        ]
        path = rng.choice(
            valid_paths * 20
            + ["a/30.02.2024.csv", "4.03.2024/notes.txt", "a/2024-03-04"]
        )
        fields = (plate, gate, lane, seen_at and format_time(seen_at), country)
        lines.append((path, _generate_record(rng, fields, separator)))
    file_headers = zip(sorted({path for path, _ in lines}), itertools.cycle(_HEADERS))
    lines[:0] = [
        (path, file_header.replace(",", separator))
        for path, file_header in file_headers
        if file_header
    ]
    return [(3 * index, path, text) for index, (path, text) in enumerate(lines)]


def _generate_segment_sheet(rng: random.Random) -> list[tuple]:
    gates = [1, 2, 3, 4, 40, 41, None]
    invalid_lengths = ["0", "0,0", "-4", "1.", "1,2,3", "\t3", "n/a", "", None]
    lengths = ["6.5", "6,5", " 0,50 ", "12", *invalid_lengths]
    return [
        (
            row_number,
            "made up",
            rng.choice(gates),
            rng.choice(gates),
            rng.choice(lengths),
        )
        for row_number in rng.sample(range(500), 60)
    ]
