"""Test the text format of messages and daily files. All malformed records are synthetic."""

import datetime as dt

import pytest
from pyspark.sql.functions import col

from gantryflow import schemas
from gantryflow.functions import records
from gantryflow.functions.records import BYTE_ORDER_MARK
from gantryflow.functions.speed import whole_speed_kmh
from gantryflow.operators.messages import decode_sightings
from tests.builders import at
from tests.compare import collect_sorted_tuples

VALID_INPUTS = {
    records.parse_integer: {"0": 0, "007": 7, "9" * 18: 10**18 - 1},
    records.parse_decimal: {"2": 2.0, "8.48": 8.48, "00.50": 0.5},
    records.parse_clock: {"0:0:0": 0, "1:02:3": 3723, "23:59:59": 86399},
    records.parse_time: {
        "2024-2-29 1:2:3": dt.datetime(2024, 2, 29, 1, 2, 3),
        # This time falls in the DST gap of the session time zone.
        "2024-03-10 02:30:00": dt.datetime(2024, 3, 10, 2, 30),
    },
    records.file_day: {
        "feed/4.03.2024.csv": dt.date(2024, 3, 4),
        "1.01.2020/04.3.2024_cleaned.csv": dt.date(2024, 3, 4),
    },
}
INVALID_INPUTS = {
    records.parse_integer: ["", " 7", "7\n", "+7", "-7", "7.0", "٧", "9" * 19],
    records.parse_decimal: ["", "1.", ".5", "1,5", "1e3", "NaN", "1.0d"],
    records.parse_clock: ["", "24:00:00", "10:60:00", "10:00:60", "10:00", "001:00:00"],
    records.parse_time: [
        "",
        "2023-02-29 10:00:00",
        "2024-03-04",
        "2024-03-04T10:00:00",
        "1:2:3",
    ],
    records.file_day: [
        "",
        "feed/30.02.2024.csv",
        "4.03.2024/notes.txt",
        "feed/x4.03.2024.csv",
    ],
}


@pytest.mark.parametrize("parse", VALID_INPUTS, ids=lambda parse: parse.__name__)
def test_parser_returns_value_if_valid_and_null_otherwise(tables, parse):
    expected = VALID_INPUTS[parse] | dict.fromkeys(INVALID_INPUTS[parse])
    input_df = tables.of("text string", [(text,) for text in expected])
    assert (
        dict(collect_sorted_tuples(input_df.withColumn("value", parse(col("text")))))
        == expected
    )


def test_malformed_field_does_not_affect_other_fields(tables):
    valid_fields = (7, 1, 2.0, at(0), "T")
    cases = [
        (f"{BYTE_ORDER_MARK}7,1,2.0,{at(0)},T\r", valid_fields),
        (f"7,1,2.0,{at(0)},T,surplus", valid_fields),
        (f"7,n/a,2.0,{at(0)}, t ", (7, None, 2.0, at(0), " t ")),
        ("7,1,1.023:59:02,T", (7, 1, None, None, None)),
        (b"7,1,2.0,,\xff", (None,) * 5),
        ("", (None,) * 5),
        (None, (None,) * 5),
    ]
    messages = [(msg_id, payload, at(0)) for msg_id, (payload, _) in enumerate(cases)]
    decoded = collect_sorted_tuples(
        decode_sightings(tables.of(schemas.MESSAGES_SCHEMA, messages))
    )
    assert [row[1:-1] for row in decoded] == [fields for _, fields in cases]


def test_pair_encode_decode_round_trip(tables):
    lengths = [0.0, 1e-5, 0.1 + 0.2, 8.48, 12345678.9, None]
    pairs = [
        (2**40 + n, 1, 2, km, at(-1), at(6 * 86400 + 9000), 2)
        for n, km in enumerate(lengths)
    ]
    encoded_df = tables.of(schemas.PAIRS_SCHEMA, pairs).select(
        schemas.PAIR_RECORD.encode().alias("payload")
    )
    assert (
        collect_sorted_tuples(
            schemas.PAIR_RECORD.decode(encoded_df, "payload").drop("payload")
        )
        == pairs
    )


def test_whole_speed_kmh_rounds_half_to_even(tables):
    expected = {
        (5.0, 160): 112.0,
        (5.0, 480): 38.0,
        (5.0, -160): -112.0,
        (5.0, 0): None,
    }
    passages_df = tables.of("length_km double, travel_s bigint", list(expected))
    speeds_df = passages_df.withColumn(
        "speed", whole_speed_kmh(col("length_km"), col("travel_s"))
    )
    assert {
        (km, seconds): speed for km, seconds, speed in collect_sorted_tuples(speeds_df)
    } == expected
