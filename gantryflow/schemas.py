"""Declared schemas of the tables, messages and files that the jobs read and write."""

from gantryflow.functions.records import (
    CLOCK,
    DECIMAL,
    INTEGER,
    TEXT,
    TIME,
    RecordLayout,
)

SIGHTINGS_SCHEMA = (
    "plate bigint, gate bigint, lane double, seen_at timestamp, country string, "
    "received_at timestamp"
)
MESSAGES_SCHEMA = "msg_id bigint, payload binary, received_at timestamp"
KEYED_MESSAGES_SCHEMA = f"{MESSAGES_SCHEMA}, batch_key string"
LINES_SCHEMA = "line_id bigint, file_path string, line_text string"
SEGMENTS_SCHEMA = "entry_gate bigint, exit_gate bigint, length_km double"
PAIRS_SCHEMA = f"plate bigint, {SEGMENTS_SCHEMA}, first_seen timestamp, last_seen timestamp, sightings bigint"
SEGMENT_SHEETS_SCHEMA = (
    "sheet_row bigint, segment_name string, entry_gate bigint, exit_gate bigint, "
    "length_text string"
)

TABLE_SCHEMAS = {
    "sightings": SIGHTINGS_SCHEMA,
    "sighting_messages": MESSAGES_SCHEMA,
    "pair_messages": KEYED_MESSAGES_SCHEMA,
    "raw_day_lines": LINES_SCHEMA,
    "day_lines": LINES_SCHEMA,
    "segments": SEGMENTS_SCHEMA,
    "segment_sheets": SEGMENT_SHEETS_SCHEMA,
}

SIGHTING_RECORD = RecordLayout(
    ",",
    {
        "plate": INTEGER,
        "gate": INTEGER,
        "lane": DECIMAL,
        "seen_at": TIME,
        "country": TEXT,
    },
)
RAW_DAY_RECORD = RecordLayout(";", SIGHTING_RECORD.fields)
DAY_RECORD = RecordLayout(",", {**SIGHTING_RECORD.fields, "seen_at": CLOCK})

PAIR_RECORD = RecordLayout(
    ",",
    {
        "plate": INTEGER,
        "entry_gate": INTEGER,
        "exit_gate": INTEGER,
        "length_km": DECIMAL,
        "first_seen": TIME,
        "last_seen": TIME,
        "sightings": INTEGER,
    },
)
SPEED_RECORD = RecordLayout(
    ",",
    {
        "plate": INTEGER,
        "seen_at": TIME,
        "entry_gate": INTEGER,
        "exit_gate": INTEGER,
        "travel_s": INTEGER,
        "speed_kmh": DECIMAL,
        "lag_s": INTEGER,
    },
)
PRESENCE_RECORD = RecordLayout(
    ",",
    {
        "entry_gate": INTEGER,
        "exit_gate": INTEGER,
        "presence": INTEGER,
        "processed_at": TIME,
        "window_start": TIME,
        "window_end": TIME,
    },
)
