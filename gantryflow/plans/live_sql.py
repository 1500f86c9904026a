"""DuckDB SQL for the exact results of ``live``, computed in one batch over the recorded feed."""

from gantryflow.plans.ingest_sql import MESSAGE_QUARANTINE
from gantryflow.plans.inputs_sql import (
    DAILY_PAIRS_CTE,
    DECODED_PAIRS_CTE,
    DECODED_SIGHTINGS_CTE,
    MATCHED_CTE,
    PAIR_DURATION_S,
    PAIR_SPEED,
    PASSAGES_CTE,
    READS_CTE,
    SEEN_CTE,
    TRIPS_CTE,
    ROUNDED_PAIR_SPEED,
    WINDOWED_PAIRS_CTE,
    latest_speeds_sql,
    slot,
    sliding_windows_sql,
)

_FEED_READS_CTE = f"""{DECODED_SIGHTINGS_CTE},
seen AS (FROM decoded WHERE plate IS NOT NULL AND gate IS NOT NULL AND seen_at IS NOT NULL)"""

_QUALIFY_FIRST_ARRIVAL = """
QUALIFY row_number() OVER (
    PARTITION BY plate, entry_gate, exit_gate, first_seen, last_seen ORDER BY received_at, msg_id
) = 1"""

_PRESENCE_SELECT = f"""
SELECT window_start, window_end, entry_gate, exit_gate,
       sum(CASE WHEN sightings = 2 THEN -1 ELSE 1 END)::BIGINT AS presence
FROM {sliding_windows_sql("counted", "last_seen")}
GROUP BY ALL"""

_SEGMENT_SPEEDS_CTE = f"""{DECODED_PAIRS_CTE},
timed AS (
    SELECT DISTINCT * EXCLUDE (msg_id, received_at), {PAIR_DURATION_S} AS travel_s
    FROM pairs
    WHERE sightings = 2 AND last_seen > first_seen
),
segment_speeds AS (
    SELECT window_start, window_end, entry_gate, exit_gate, count(*) AS pairs,
           avg(travel_s) AS mean_travel_s, max(travel_s) AS max_travel_s,
           3600 * sum(length_km) / sum(travel_s) AS speed_kmh
    FROM {sliding_windows_sql("timed", "last_seen")}
    GROUP BY ALL
)"""

STREAM_SIGHTINGS_DECODE = f"""
WITH {DECODED_SIGHTINGS_CTE} SELECT msg_id, plate, gate, lane, seen_at, country FROM decoded
"""

STREAM_SIGHTINGS_SCREEN = f"""
WITH {DECODED_SIGHTINGS_CTE}
SELECT msg_id, coalesce(reason, 'future') AS reason, decoded.received_at
FROM decoded LEFT JOIN (FROM ({MESSAGE_QUARANTINE}) WHERE reason <> 'unknown_gate') USING (msg_id)
WHERE reason IS NOT NULL OR seen_at > decoded.received_at + INTERVAL 20 MINUTES
"""

STREAM_SIGHTINGS_DEDUP = f"""
WITH {_FEED_READS_CTE}
SELECT plate, gate, seen_at, msg_id, lane, country
FROM seen
QUALIFY row_number() OVER (PARTITION BY plate, gate, seen_at ORDER BY received_at, msg_id) = 1
"""

STREAM_ARCHIVE_RESTART = f"""
WITH {DECODED_SIGHTINGS_CTE}
SELECT seen_at::DATE AS seen_day, gate, count(*) AS stored_rows, count(DISTINCT plate) AS plates,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM decoded
WHERE seen_at IS NOT NULL
GROUP BY ALL
"""

STREAM_GATE_PAIRS = f"""
WITH {_FEED_READS_CTE}, {WINDOWED_PAIRS_CTE} SELECT * FROM windowed_pairs WHERE entry_gate IS NOT NULL
"""

STREAM_LAST_POSITION = f"""
WITH {_FEED_READS_CTE}
SELECT plate, gate, lane, seen_at, country, exit_gate AS next_gate
FROM seen LEFT JOIN segments ON gate = entry_gate
QUALIFY row_number() OVER (PARTITION BY plate ORDER BY seen_at DESC, gate DESC, msg_id DESC) = 1
"""

STREAM_CHAIN_SPEED = f"WITH {_FEED_READS_CTE}, {WINDOWED_PAIRS_CTE} {latest_speeds_sql('windowed_pairs')}"

STREAM_CHAIN_PRESENCE = f"""
WITH {_FEED_READS_CTE}, {MATCHED_CTE},
updates AS (
    SELECT plate, entry_gate, exit_gate, min(seen_at) OVER so_far AS first_seen,
           max(seen_at) OVER so_far AS last_seen, count(*) OVER so_far AS sightings
    FROM {sliding_windows_sql("matched", "seen_at")}
    WHERE entry_gate IS NOT NULL
    WINDOW so_far AS (PARTITION BY window_start, plate, entry_gate ORDER BY received_at, msg_id)
),
counted AS (SELECT * EXCLUDE (sightings), min(sightings) AS sightings FROM updates GROUP BY ALL)
{_PRESENCE_SELECT}
"""

STREAM_CHAIN_PLATE_FEATURES = f"""
WITH {_FEED_READS_CTE}, {DAILY_PAIRS_CTE}
SELECT plate, count(*) AS pairs, sum(length_km) AS total_km, avg({PAIR_DURATION_S}) AS mean_travel_s,
       avg({PAIR_SPEED}) AS mean_speed_kmh
FROM daily_pairs
WHERE entry_gate IS NOT NULL AND sightings = 2 AND last_seen > first_seen
GROUP BY plate
"""

PAIR_TABLE_UPSERT = f"""
WITH {DECODED_PAIRS_CTE}
SELECT plate, entry_gate, exit_gate, first_seen, length_km, last_seen, sightings
FROM pairs
QUALIFY row_number() OVER (
    PARTITION BY plate, entry_gate, exit_gate, first_seen
    ORDER BY sightings DESC, last_seen DESC, length_km DESC
) = 1
"""

STREAM_LATEST_SPEED = f"WITH {DECODED_PAIRS_CTE} {latest_speeds_sql('pairs')}"

STREAM_TRAVEL_TIMES_PUBLISH = f"""
WITH {DECODED_PAIRS_CTE}
SELECT msg_id, {PAIR_DURATION_S} AS travel_s,
       date_diff('second', last_seen, date_trunc('second', received_at)) AS lag_s,
       plate || ',' || strftime(last_seen, '%Y-%m-%d %H:%M:%S') || ',' || entry_gate || ','
       || exit_gate || ',' || travel_s || ',' || {ROUNDED_PAIR_SPEED}::HUGEINT || '.0,' || lag_s
       AS payload
FROM pairs
WHERE sightings = 2 {_QUALIFY_FIRST_ARRIVAL}
"""

STREAM_SEGMENT_PRESENCE = f"""
WITH {DECODED_PAIRS_CTE}, counted AS (FROM pairs {_QUALIFY_FIRST_ARRIVAL}) {_PRESENCE_SELECT}
"""

STREAM_SEGMENT_SPEEDS = f"WITH {_SEGMENT_SPEEDS_CTE} SELECT * FROM segment_speeds"

STREAM_SLOWDOWN_ALERTS = f"""
WITH {_SEGMENT_SPEEDS_CTE}, {SEEN_CTE}, {PASSAGES_CTE},
history AS (SELECT entry_gate, exit_gate, avg(travel_s) AS usual_s FROM passages GROUP BY ALL)
SELECT window_start, window_end, entry_gate, exit_gate, pairs, mean_travel_s AS live_s, usual_s
FROM segment_speeds JOIN history USING (entry_gate, exit_gate)
WHERE mean_travel_s > 1.5 * usual_s
"""

STREAM_TRIPS = f"WITH {SEEN_CTE}, {TRIPS_CTE} SELECT * FROM trips"

STREAM_SPEEDING_ALERTS = f"""
WITH {SEEN_CTE}, {PASSAGES_CTE} SELECT * EXCLUDE (length_km, step_no) FROM passages WHERE speed_kmh > 130
"""

STREAM_OVERDUE_VEHICLES = f"""
WITH {SEEN_CTE}, {READS_CTE}
SELECT plate, entry_gate, exit_gate, seen_at AS entered_at, seen_at + INTERVAL 20 MINUTES AS due_at
FROM reads entry JOIN segments ON gate = entry_gate
WHERE due_at <= (SELECT max(seen_at) FROM reads)
  AND NOT EXISTS (
      FROM reads later
      WHERE later.plate = entry.plate AND later.gate = exit_gate
        AND later.seen_at > entry.seen_at AND later.seen_at < entry.seen_at + INTERVAL 20 MINUTES
  )
"""

STREAM_GATE_FLOW = f"""
WITH {SEEN_CTE}
SELECT {slot("seen_at")} AS slot_start, gate, lane,
       count(*) FILTER (received_at <= seen_at + INTERVAL 20 MINUTES) AS timely_rows,
       count(*) FILTER (received_at > seen_at + INTERVAL 20 MINUTES) AS late_rows
FROM seen
WHERE gate IS NOT NULL AND seen_at IS NOT NULL
GROUP BY ALL
"""

STREAM_GATE_SILENCES = f"""
WITH {SEEN_CTE},
gaps AS (
    SELECT gate, seen_at AS silent_since,
           lead(seen_at) OVER (PARTITION BY gate ORDER BY seen_at) AS resumed_at,
           max(seen_at) OVER () AS latest
    FROM (SELECT DISTINCT gate, seen_at FROM seen WHERE gate IS NOT NULL AND seen_at IS NOT NULL)
)
SELECT gate, silent_since, resumed_at,
       date_diff('second', silent_since, coalesce(resumed_at, latest)) AS silent_s
FROM gaps
WHERE silent_s >= 1200
"""
