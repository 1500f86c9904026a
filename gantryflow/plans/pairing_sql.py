"""DuckDB SQL equivalents of the ``pairing`` queries."""

from gantryflow.plans.inputs_sql import (
    DAILY_PAIRS_CTE,
    MATCHED_CTE,
    PASSAGES_CTE,
    READS_CTE,
    SEEN_CTE,
    WINDOWED_PAIRS_CTE,
    latest_speeds_sql,
    sliding_windows_sql,
)

SIGHTING_SEGMENT_MATCHES = f"""
WITH {SEEN_CTE}
SELECT plate, gate, lane, seen_at, country, entry_gate, exit_gate, length_km
FROM seen LEFT JOIN segments ON gate = entry_gate OR gate = exit_gate
"""

UNMATCHED_GATES = f"""
WITH {SEEN_CTE}
SELECT gate, count(*) AS sightings, count(DISTINCT plate) AS plates, min(seen_at) AS first_seen,
       max(seen_at) AS last_seen, count(*) / (SELECT count(*) FROM seen) AS traffic_share
FROM seen
WHERE NOT EXISTS (FROM segments WHERE gate = entry_gate OR gate = exit_gate)
GROUP BY gate
"""

PAIRS_WINDOWED = f"WITH {SEEN_CTE}, {WINDOWED_PAIRS_CTE} SELECT * FROM windowed_pairs"

PAIRS_DAILY = f"WITH {SEEN_CTE}, {DAILY_PAIRS_CTE} SELECT * FROM daily_pairs"

LATEST_SPEED = (
    f"WITH {SEEN_CTE}, {WINDOWED_PAIRS_CTE} {latest_speeds_sql('windowed_pairs')}"
)

SEGMENT_PRESENCE = f"""
WITH {SEEN_CTE}, {WINDOWED_PAIRS_CTE},
pairs AS (
    SELECT DISTINCT * EXCLUDE (window_start, window_end)
    FROM windowed_pairs
    WHERE entry_gate IS NOT NULL
)
SELECT window_start, window_end, entry_gate, exit_gate,
       sum(CASE WHEN sightings = 2 THEN -1 ELSE 1 END)::BIGINT AS presence
FROM {sliding_windows_sql("pairs", "last_seen")}
GROUP BY ALL
"""

SEGMENT_PLATES_WINDOWED = f"""
WITH {SEEN_CTE}, {WINDOWED_PAIRS_CTE}
SELECT window_start, window_end, entry_gate, exit_gate, count(*) AS plates
FROM (
    FROM windowed_pairs
    WHERE sightings = 2 AND entry_gate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY window_start, plate ORDER BY first_seen DESC, last_seen DESC, entry_gate DESC
    ) = 1
)
GROUP BY ALL
"""

PAIRING_RULE_AUDIT = f"""
WITH {SEEN_CTE}, {MATCHED_CTE},
kinds AS (
    SELECT entry_gate, exit_gate, count(*) AS sightings,
           CASE WHEN count(*) = 1 THEN 'single'
                WHEN count(*) >= 3 THEN 'many'
                WHEN count(DISTINCT gate) = 1 THEN 'same_gate'
                WHEN count(DISTINCT seen_at) = 1 THEN 'same_time'
                WHEN arg_min(gate, seen_at) = entry_gate THEN 'forward'
                ELSE 'reversed'
           END AS kind
    FROM matched
    WHERE entry_gate IS NOT NULL
    GROUP BY plate, seen_at::DATE, entry_gate, exit_gate
)
SELECT entry_gate, exit_gate, kind, count(*) AS group_count, sum(sightings)::BIGINT AS sightings,
       count(*) / sum(count(*)) OVER (PARTITION BY entry_gate) AS group_share
FROM kinds
GROUP BY entry_gate, exit_gate, kind
"""

PAIRS_STRICT = f"WITH {SEEN_CTE}, {PASSAGES_CTE} SELECT * EXCLUDE (length_km, step_no) FROM strict_pairs"

PAIR_WINDOW_AUDIT = f"""
WITH {SEEN_CTE}, {PASSAGES_CTE},
tried AS (SELECT *, unnest([10, 20, 30, 60]) AS window_minutes FROM strict_pairs)
SELECT entry_gate, exit_gate, window_minutes, count(*) AS drives,
       count(*) FILTER (
           exited_at < time_bucket(to_minutes(window_minutes // 2), entered_at)
                       + to_minutes(window_minutes)
       ) AS caught,
       caught / drives AS caught_share
FROM tried
GROUP BY entry_gate, exit_gate, window_minutes
"""

OCCUPANCY_EXACT = f"""
WITH {SEEN_CTE}, {PASSAGES_CTE},
changes AS (
    SELECT entry_gate, exit_gate, seen_at, 1 AS change FROM reads JOIN segments ON gate = entry_gate
    UNION ALL
    SELECT entry_gate, exit_gate, exited_at, -1 FROM strict_pairs
)
SELECT window_start, window_end, entry_gate, exit_gate, count(*) FILTER (change = 1) AS entries,
       count(*) FILTER (change = -1) AS exits, sum(change)::BIGINT AS presence
FROM {sliding_windows_sql("changes", "seen_at")}
GROUP BY ALL
"""

DOUBLE_READS_COLLAPSE = f"""
WITH {SEEN_CTE}, {READS_CTE},
gaps AS (
    SELECT *, seen_at - lag(seen_at) OVER (PARTITION BY plate, gate ORDER BY seen_at) AS gap
    FROM reads
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 3 SECONDS)
              OVER (PARTITION BY plate, gate ORDER BY seen_at) AS crossing
    FROM gaps
)
SELECT plate, gate, min(seen_at) AS seen_at, max(seen_at) AS last_seen,
       sum(copies)::BIGINT AS copies, arg_min_null(lane, seen_at) AS lane
FROM numbered
GROUP BY plate, gate, crossing
"""
