"""Common table expressions shared by the DuckDB reference queries. Timestamps are naive UTC."""

SEEN_CTE = """
seen AS (
    SELECT plate, gate, lane, make_timestamp(epoch_us(seen_at)) AS seen_at, country,
           make_timestamp(epoch_us(received_at)) AS received_at
    FROM sightings
)"""

READS_CTE = """
reads AS (
    SELECT plate, gate, seen_at, count(*) AS copies, min(lane) AS lane
    FROM seen
    WHERE plate IS NOT NULL AND gate IS NOT NULL AND seen_at IS NOT NULL
    GROUP BY ALL
)"""

STEPS_CTE = f"""{READS_CTE},
steps AS (
    SELECT *, row_number() OVER history AS step_no,
           lag(gate) OVER history AS previous_gate,
           lag(seen_at) OVER history AS previous_at,
           lag(lane) OVER history AS previous_lane,
           date_diff('second', lag(seen_at) OVER history, seen_at) AS gap_s
    FROM reads
    WINDOW history AS (PARTITION BY plate ORDER BY seen_at, gate)
)"""

PASSAGES_CTE = f"""{STEPS_CTE},
strict_pairs AS (
    SELECT plate, entry_gate, exit_gate, previous_at AS entered_at, seen_at AS exited_at,
           gap_s AS travel_s, length_km * 1000 / nullif(gap_s, 0) * 3.6 AS speed_kmh,
           length_km, step_no
    FROM steps JOIN segments ON previous_gate = entry_gate AND gate = exit_gate
),
passages AS (SELECT * FROM strict_pairs WHERE travel_s BETWEEN 1 AND 1199)"""

TRIPS_CTE = f"""{STEPS_CTE},
trips AS (
    SELECT plate, min(seen_at) AS started_at, max(seen_at) AS ended_at,
           arg_min(gate, step_no) AS origin_gate, arg_max(gate, step_no) AS destination_gate,
           count(*) AS read_count
    FROM (
        SELECT *, count(*) FILTER (gap_s >= 1200) OVER (PARTITION BY plate ORDER BY step_no) AS trip
        FROM steps
    )
    GROUP BY plate, trip
)"""

MATCHED_CTE = """
matched AS (
    SELECT seen.*, entry_gate, exit_gate, length_km
    FROM seen LEFT JOIN segments ON gate = entry_gate OR gate = exit_gate
    WHERE plate IS NOT NULL AND seen_at IS NOT NULL
)"""

DAILY_PAIRS_CTE = f"""{MATCHED_CTE},
daily_pairs AS (
    SELECT seen_at::DATE AS seen_day, plate, entry_gate, exit_gate, length_km,
           min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS sightings
    FROM matched
    GROUP BY ALL
)"""


def slot(time_col: str) -> str:
    """Return SQL that truncates a timestamp to the start of its 10-minute slot."""
    return f"time_bucket(INTERVAL 10 MINUTES, {time_col})"


def sliding_windows_sql(table: str, time_col: str) -> str:
    """Return a subquery that explodes each row into the two sliding windows containing it."""
    return f"""(
        SELECT *, window_start + INTERVAL 20 MINUTES AS window_end
        FROM (
            SELECT *, unnest([{slot(time_col)}, {slot(time_col)} - INTERVAL 10 MINUTES]) AS window_start
            FROM {table}
        )
    )"""


WINDOWED_PAIRS_CTE = f"""{MATCHED_CTE},
windowed_pairs AS (
    SELECT window_start, window_end, plate, entry_gate, exit_gate, length_km,
           min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS sightings
    FROM {sliding_windows_sql("matched", "seen_at")}
    GROUP BY ALL
)"""

PAIR_DURATION_S = "date_diff('second', first_seen, last_seen)"
PAIR_SPEED = f"length_km * 1000 / nullif({PAIR_DURATION_S}, 0) * 3.6"
ROUNDED_PAIR_SPEED = f"round_even({PAIR_SPEED}, 0)"


def latest_speeds_sql(pairs_table: str) -> str:
    """Return a query for each plate's rounded speed on its most recently completed pair."""
    return f"""
    SELECT plate, last_seen AS seen_at, entry_gate, exit_gate, {PAIR_DURATION_S} AS travel_s,
           {ROUNDED_PAIR_SPEED} AS speed_kmh
    FROM {pairs_table}
    WHERE sightings = 2 AND entry_gate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY plate
        ORDER BY last_seen DESC, first_seen DESC, entry_gate DESC, exit_gate DESC, length_km DESC
    ) = 1"""


COUNTRY_CODE = (
    "CASE WHEN regexp_full_match(trim(country, ' '), '[A-Za-z]{1,3}') "
    "THEN upper(trim(country, ' ')) END"
)

CLOCK_PATTERN = "([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"


def _clean_record_sql(text_expr: str) -> str:
    return rf"regexp_replace({text_expr}, '^\x{{FEFF}}|\r$', '', 'g')"


def _parse_integer_sql(index: int) -> str:
    return f"CASE WHEN regexp_full_match(f[{index}], '[0-9]{{1,18}}') THEN f[{index}]::BIGINT END"


def _parse_decimal_sql(index: int) -> str:
    pattern = r"[0-9]{1,18}(\.[0-9]+)?"
    return f"CASE WHEN regexp_full_match(f[{index}], '{pattern}') THEN f[{index}]::DOUBLE END"


def _parse_timestamp_sql(index: int) -> str:
    pattern = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} " + CLOCK_PATTERN
    return f"""CASE WHEN regexp_full_match(f[{index}], '{pattern}') AND f[{index}] NOT LIKE '0000%'
                    THEN try_strptime(f[{index}], '%Y-%m-%d %H:%M:%S') END"""


def file_day_timestamp_sql(time_expr: str) -> str:
    """Return SQL that combines ``file_day`` and a time-of-day string into a timestamp."""
    return f"""CASE WHEN regexp_full_match({time_expr}, '{CLOCK_PATTERN}')
                    THEN file_day + try_strptime({time_expr}, '%H:%M:%S')::TIME END"""


def _message_fields_sql(table: str) -> str:
    return f"""(
        SELECT msg_id, payload, make_timestamp(epoch_us(received_at)) AS received_at,
               {_clean_record_sql("try(decode(payload))")} AS record, string_split(record, ',') AS f
        FROM {table}
    )"""


def _line_fields_sql(table: str, separator: str) -> str:
    file_date_expr = (
        r"regexp_extract(string_split(file_path, '/')[-1], '^\d{1,2}\.\d{1,2}\.\d{4}')"
    )
    return f"""(
        SELECT line_id, file_path, try_strptime({file_date_expr}, '%d.%m.%Y')::DATE AS file_day,
               {_clean_record_sql("line_text")} AS record, string_split(record, '{separator}') AS f,
               f[1] = 'plate' AS is_header
        FROM {table}
    )"""


def _sighting_fields_sql(seen_at_expr: str) -> str:
    return f"""{_parse_integer_sql(1)} AS plate, {_parse_integer_sql(2)} AS gate, {_parse_decimal_sql(3)} AS lane,
           {seen_at_expr} AS seen_at, nullif(f[5], '') AS country"""


DECODED_SIGHTINGS_CTE = f"""
decoded AS (SELECT *, {_sighting_fields_sql(_parse_timestamp_sql(4))} FROM {_message_fields_sql("sighting_messages")})"""

RAW_LINES_CTE = f"""
decoded AS (SELECT *, {_sighting_fields_sql(_parse_timestamp_sql(4))} FROM {_line_fields_sql("raw_day_lines", ";")})"""

DAY_LINES_CTE = f"""
decoded AS (
    SELECT *, {_sighting_fields_sql(file_day_timestamp_sql("f[4]"))} FROM {_line_fields_sql("day_lines", ",")}
)"""


def _field_by_header_sql(*header_names: str) -> str:
    return f"texts[list_position([title IN {header_names} FOR title IN titles], true)]"


LINES_BY_HEADER_CTE = f"""
files AS (
    SELECT source, line_id, file_day, record, first(record) OVER file AS header,
           first(line_id) OVER file AS header_id
    FROM (
        SELECT 'raw_day_lines' AS source, * FROM {_line_fields_sql("raw_day_lines", ";")}
        UNION ALL SELECT 'day_lines', * FROM {_line_fields_sql("day_lines", ",")}
    )
    WINDOW file AS (PARTITION BY source, file_path ORDER BY line_id)
),
split AS (
    SELECT *, CASE WHEN contains(header, ';') THEN ';' ELSE ',' END AS separator,
           string_split(record, separator) AS texts,
           [trim(title, ' ') FOR title IN string_split(lower(header), separator)] AS titles
    FROM files
    WHERE line_id <> header_id
),
placed AS (
    SELECT *, [{_field_by_header_sql("plate", "targa")}, {_field_by_header_sql("gate", "varco")}, {_field_by_header_sql("lane", "corsia")},
               {_field_by_header_sql("seen_at", "timestamp")}, {_field_by_header_sql("country", "nazione")}] AS f
    FROM split
),
decoded AS (
    SELECT *, {_sighting_fields_sql(f"coalesce({_parse_timestamp_sql(4)}, {file_day_timestamp_sql('f[4]')})")} FROM placed
)"""

DECODED_PAIRS_CTE = f"""
records AS (
    SELECT msg_id, received_at, {_parse_integer_sql(1)} AS plate, {_parse_integer_sql(2)} AS entry_gate,
           {_parse_integer_sql(3)} AS exit_gate, {_parse_decimal_sql(4)} AS length_km, {_parse_timestamp_sql(5)} AS first_seen,
           {_parse_timestamp_sql(6)} AS last_seen, {_parse_integer_sql(7)} AS sightings
    FROM {_message_fields_sql("pair_messages")}
),
pairs AS (SELECT * FROM records WHERE COLUMNS(*) IS NOT NULL)"""
