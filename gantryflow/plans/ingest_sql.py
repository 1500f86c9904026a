"""DuckDB reference SQL for the queries in ``ingest``."""

from gantryflow.plans.inputs_sql import (
    DAILY_PAIRS_CTE,
    DAY_LINES_CTE,
    DECODED_PAIRS_CTE,
    DECODED_SIGHTINGS_CTE,
    LINES_BY_HEADER_CTE,
    MATCHED_CTE,
    PAIR_SPEED,
    PASSAGES_CTE,
    RAW_LINES_CTE,
    SEEN_CTE,
    STEPS_CTE,
    latest_speeds_sql,
    file_day_timestamp_sql,
    sliding_windows_sql,
)

DAY_FILES_PROFILE = f"""
WITH {RAW_LINES_CTE}
SELECT file_path, file_day,
       count(*) FILTER (NOT is_header) AS line_count,
       count(plate) FILTER (NOT is_header) AS plate_filled,
       count(gate) FILTER (NOT is_header) AS gate_filled,
       count(lane) FILTER (NOT is_header) AS lane_filled,
       count(seen_at) FILTER (NOT is_header) AS time_filled,
       count(country) FILTER (NOT is_header) AS country_filled,
       count(DISTINCT plate) FILTER (NOT is_header) AS plates,
       min(seen_at) FILTER (NOT is_header) AS first_seen,
       max(seen_at) FILTER (NOT is_header) AS last_seen,
       count(*) FILTER (NOT is_header AND seen_at::DATE <> file_day) AS other_day_lines
FROM decoded
GROUP BY ALL
"""

DAY_FILES_CLEAN = f"""
WITH {RAW_LINES_CTE}
SELECT line_id, strftime(file_day, '%d.%m.%Y') || '_cleaned.csv' AS out_file,
       row_number() OVER (PARTITION BY file_day ORDER BY seen_at, line_id) AS line_no,
       plate, gate, lane, strftime(seen_at, '%H:%M:%S') AS time_of_day, country
FROM decoded
WHERE NOT is_header AND seen_at::DATE = file_day
"""

_LOOSE_CLOCK_PATTERN = r"'\d{1,2}:\d{1,2}:\d{1,2}'"

DAY_FILES_REPLAY = f"""
WITH {DAY_LINES_CTE},
timed AS (
    SELECT line_id, record, {file_day_timestamp_sql(f"regexp_extract(record, {_LOOSE_CLOCK_PATTERN})")} AS original_at
    FROM decoded
    WHERE NOT is_header
),
shifted AS (
    SELECT *, TIMESTAMP '2025-01-01' + (original_at - min(original_at) OVER ()) AS replay_at
    FROM timed
    WHERE original_at IS NOT NULL
)
SELECT line_id, original_at, replay_at,
       regexp_replace(record, {_LOOSE_CLOCK_PATTERN}, strftime(replay_at, '%Y-%m-%d %H:%M:%S')) AS payload
FROM shifted
"""

DAY_FILES_IMPORT = f"""
WITH {LINES_BY_HEADER_CTE}
SELECT source, line_id, plate, gate, lane, seen_at, country FROM decoded WHERE seen_at IS NOT NULL
"""

DAY_REPLAY_LIVE_RUN = f"""
WITH {DAY_LINES_CTE}, seen AS (FROM decoded), {MATCHED_CTE},
updates AS (
    SELECT plate, entry_gate, exit_gate, length_km, min(seen_at) OVER so_far AS first_seen,
           max(seen_at) OVER so_far AS last_seen, count(*) OVER so_far AS sightings
    FROM {sliding_windows_sql("matched", "seen_at")}
    WHERE entry_gate IS NOT NULL
    WINDOW so_far AS (PARTITION BY window_start, plate, entry_gate ORDER BY seen_at, line_id)
),
counted AS (SELECT * EXCLUDE (sightings), min(sightings) AS sightings FROM updates GROUP BY ALL),
sums AS (
    SELECT window_start, entry_gate, exit_gate, length_km,
           sum(CASE WHEN sightings = 2 THEN -1 ELSE 1 END)::BIGINT AS presence
    FROM {sliding_windows_sql("counted", "last_seen")}
    GROUP BY ALL
),
speeds AS ({latest_speeds_sql("updates")})
SELECT window_start, entry_gate, exit_gate, presence, count(plate) AS plates,
       length_km * 3600 / nullif(avg(travel_s), 0) AS speed_kmh
FROM sums LEFT JOIN {sliding_windows_sql("speeds", "seen_at")} USING (window_start, entry_gate, exit_gate)
GROUP BY window_start, entry_gate, exit_gate, presence, length_km
"""

DAY_FILES_BACKFILL = f"""
WITH {RAW_LINES_CTE},
seen AS (SELECT * FROM decoded WHERE seen_at::DATE = file_day), {PASSAGES_CTE}
SELECT exited_at::DATE AS exit_day, entry_gate, exit_gate, count(*) AS passages,
       count(*) FILTER (entered_at::DATE < exited_at::DATE) AS overnight_passages,
       count(DISTINCT plate) AS plates, length_km * 3600 / avg(travel_s) AS speed_kmh
FROM passages
GROUP BY exit_day, entry_gate, exit_gate, length_km
"""

_LAST_PAIRS_CTE = f"""
WITH {DAY_LINES_CTE}, seen AS (FROM decoded), {DAILY_PAIRS_CTE},
last_pairs AS (
    SELECT *, seen_day AS file_day, {PAIR_SPEED} AS speed_kmh,
           avg({PAIR_SPEED}) OVER (PARTITION BY seen_day, plate) AS mean_speed_kmh
    FROM daily_pairs
    WHERE sightings = 2
    QUALIFY row_number() OVER (
        PARTITION BY seen_day, plate
        ORDER BY first_seen DESC, last_seen DESC, entry_gate DESC NULLS LAST
    ) = 1
)"""

DAY_REPORT_LAST_SPEED = f"""{_LAST_PAIRS_CTE}
SELECT file_day, plate, last_seen AS seen_at, entry_gate, exit_gate, speed_kmh FROM last_pairs
"""

DAY_REPORT_MEAN_SPEED = f"""{_LAST_PAIRS_CTE}
SELECT file_day, plate, entry_gate, exit_gate, mean_speed_kmh FROM last_pairs
"""

DAY_REPORT_SEGMENT_PLATES = f"""{_LAST_PAIRS_CTE}
SELECT file_day, entry_gate, exit_gate, count(*) AS plates FROM last_pairs GROUP BY ALL
"""

MESSAGE_QUARANTINE = f"""
WITH {DECODED_SIGHTINGS_CTE}
SELECT * FROM (
    SELECT msg_id,
           CASE WHEN payload IS NULL OR record = '' THEN 'empty'
                WHEN record IS NULL THEN 'encoding'
                WHEN len(f) <> 5 THEN 'field_count'
                WHEN plate IS NULL THEN 'plate'
                WHEN gate IS NULL THEN 'gate'
                WHEN seen_at IS NULL THEN 'seen_at'
                WHEN lane IS NULL AND f[3] <> '' THEN 'lane'
                WHEN gate NOT IN (SELECT unnest([entry_gate, exit_gate]) FROM segments)
                THEN 'unknown_gate'
           END AS reason,
           received_at
    FROM decoded
)
WHERE reason IS NOT NULL
"""

PAIR_FEED_AUDIT = f"""
WITH {DECODED_PAIRS_CTE}
SELECT batch_key, min(r.received_at) AS received_at, count(DISTINCT r.received_at) AS deliveries,
       count(*) AS messages, count(*) - count(pairs.msg_id) AS unreadable,
       date_diff('second', max(r.last_seen), min(r.received_at)) AS lag_s
FROM pair_messages JOIN records r USING (msg_id) LEFT JOIN pairs USING (msg_id)
GROUP BY batch_key
"""

SEGMENT_TABLE_MERGE = """
WITH winners AS (
    SELECT *, try_cast(replace(length_text, ',', '.') AS DOUBLE) AS length_km
    FROM segment_sheets
    WHERE entry_gate <> exit_gate AND length_km > 0
      AND regexp_full_match(length_text, ' *[0-9]+([.,][0-9]+)? *')
    QUALIFY row_number() OVER (PARTITION BY entry_gate ORDER BY sheet_row DESC) = 1
)
SELECT entry_gate, coalesce(w.exit_gate, s.exit_gate) AS exit_gate,
       coalesce(w.length_km, s.length_km) AS length_km, sheet_row,
       CASE WHEN s.exit_gate IS NULL THEN 'inserted'
            WHEN w.exit_gate <> s.exit_gate OR w.length_km <> s.length_km THEN 'updated'
            ELSE 'unchanged'
       END AS outcome
FROM segments s FULL JOIN winners w USING (entry_gate)
"""

SEGMENT_TOTALS_MERGE = f"""
WITH {SEEN_CTE}, {PASSAGES_CTE}
SELECT entry_gate, exit_gate, date_trunc('hour', exited_at) AS hour_start, count(*) AS passages,
       sum(travel_s)::BIGINT AS total_travel_s, min(travel_s) AS min_travel_s
FROM passages
GROUP BY ALL
"""

PASSAGE_HISTORY_RESTATE = f"""
WITH {SEEN_CTE}, {STEPS_CTE},
lists AS (
    SELECT entry_gate, exit_gate, was.length_km AS old_km, now.length_km AS new_km
    FROM segments was FULL JOIN ({SEGMENT_TABLE_MERGE}) now USING (entry_gate, exit_gate)
)
SELECT plate, entry_gate, exit_gate, previous_at AS entered_at, gap_s AS travel_s,
       CASE WHEN old_km IS NULL THEN 'inserted' WHEN new_km IS NULL THEN 'deleted' ELSE 'updated'
       END AS outcome,
       old_km * 1000 / gap_s * 3.6 AS old_speed_kmh, new_km * 1000 / gap_s * 3.6 AS new_speed_kmh
FROM steps JOIN lists ON previous_gate = entry_gate AND gate = exit_gate
WHERE gap_s BETWEEN 1 AND 1199 AND old_km IS DISTINCT FROM new_km
"""

ARCHIVE_RETENTION = f"""
WITH {SEEN_CTE},
timed AS (
    SELECT *, least(seen_at, received_at) AS time,
           time >= max(received_at) OVER ()::DATE - 6 AS is_kept
    FROM seen
)
SELECT date_trunc('hour', time) AS hour_start, gate, count(*) FILTER (is_kept) AS kept_rows,
       count(DISTINCT plate) FILTER (is_kept) AS kept_plates,
       count(*) FILTER (NOT is_kept) AS folded_rows
FROM timed
GROUP BY ALL
"""
