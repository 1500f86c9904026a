"""DuckDB reference SQL for the exact (non-approximate) queries in ``gates``."""

from gantryflow.plans.inputs_sql import (
    COUNTRY_CODE,
    PASSAGES_CTE,
    READS_CTE,
    SEEN_CTE,
    STEPS_CTE,
)

_VALID_SIGHTINGS_CTE = (
    f"{SEEN_CTE}, located AS (FROM seen WHERE gate IS NOT NULL AND seen_at IS NOT NULL)"
)

_GATE_TRIPLES_CTE = """
triples AS (
    SELECT a.entry_gate AS from_gate, a.exit_gate AS gate, b.exit_gate AS to_gate
    FROM segments a JOIN segments b ON a.exit_gate = b.entry_gate
)"""

GATE_LANES = f"""
WITH {_VALID_SIGHTINGS_CTE}
SELECT gate, lane, seen_at AS first_seen, plate, country,
       count(*) OVER (PARTITION BY gate, lane) AS sightings,
       count(*) OVER (PARTITION BY gate, lane) / count(*) OVER (PARTITION BY gate) AS lane_share
FROM located
QUALIFY row_number() OVER (
    PARTITION BY gate, lane ORDER BY seen_at, received_at, plate NULLS LAST, country NULLS LAST
) = 1
"""

LANE_DIRECTIONS = f"""
WITH {SEEN_CTE}, {STEPS_CTE},
moves AS (
    SELECT entry_gate, exit_gate, previous_lane, gap_s, true AS along
    FROM steps JOIN segments ON previous_gate = entry_gate AND gate = exit_gate
    UNION ALL
    SELECT entry_gate, exit_gate, previous_lane, gap_s, false
    FROM steps JOIN segments ON previous_gate = exit_gate AND gate = entry_gate
)
SELECT entry_gate, exit_gate, previous_lane AS lane, count(*) FILTER (along) AS forward_moves,
       count(*) FILTER (NOT along) AS backward_moves,
       ['backward', 'tie', 'forward'][sign(forward_moves - backward_moves) + 2] AS direction
FROM moves
WHERE gap_s BETWEEN 1 AND 1199
GROUP BY entry_gate, exit_gate, previous_lane
"""

GATE_PEAK_HOURS = f"""
WITH {SEEN_CTE}, {READS_CTE},
spans AS (
    SELECT gate, seen_day, day_reads, seen_day + to_minutes(unnest(range(0, 1381, 10))) AS start_at
    FROM (SELECT gate, seen_at::DATE AS seen_day, count(*) AS day_reads FROM reads GROUP BY ALL)
)
SELECT s.gate, seen_day, day_reads, start_at AS peak_start, count(*) AS peak_reads,
       count(*) / day_reads AS peak_share
FROM spans s JOIN reads r ON s.gate = r.gate AND seen_day = seen_at::DATE
WHERE seen_at >= start_at AND seen_at < start_at + INTERVAL 1 HOUR
GROUP BY s.gate, seen_day, day_reads, start_at
QUALIFY row_number() OVER (PARTITION BY s.gate, seen_day ORDER BY count(*) DESC, start_at) = 1
"""

DASHBOARD_ROLLUP = f"""
WITH {_VALID_SIGHTINGS_CTE}
SELECT seen_day, gate, code AS country, count(*) AS sightings, count(DISTINCT plate) AS plates
FROM (SELECT *, seen_at::DATE AS seen_day, coalesce({COUNTRY_CODE}, 'UNKNOWN') AS code FROM located)
GROUP BY CUBE (seen_day, gate, code)
HAVING count(*) > 0
"""

GATE_MISS_RATES = f"""
WITH {SEEN_CTE}, {STEPS_CTE}, {_GATE_TRIPLES_CTE},
counted AS (
    SELECT *,
           (SELECT count(*)
            FROM steps a JOIN steps b ON a.plate = b.plate AND a.step_no + 1 = b.step_no
            WHERE a.previous_gate = t.from_gate AND a.gate = t.gate AND b.gate = t.to_gate
              AND a.gap_s + b.gap_s BETWEEN 1 AND 2399) AS detected,
           (SELECT count(*)
            FROM steps a
            WHERE a.previous_gate = t.from_gate AND a.gate = t.to_gate
              AND a.gap_s BETWEEN 1 AND 2399) AS missed
    FROM triples t
)
SELECT *, missed / nullif(detected + missed, 0) AS miss_rate FROM counted
"""

GATE_CLOCK_DRIFT = f"""
WITH {SEEN_CTE}, {PASSAGES_CTE}, {_GATE_TRIPLES_CTE},
shifted AS (
    SELECT *, travel_s - median(travel_s) OVER (PARTITION BY entry_gate) AS shift_s FROM passages
),
arriving AS (
    SELECT entry_gate AS from_gate, exited_at::DATE AS seen_day, median(shift_s) AS in_shift_s
    FROM shifted GROUP BY ALL
),
leaving AS (
    SELECT entry_gate AS gate, entered_at::DATE AS seen_day, median(shift_s) AS out_shift_s
    FROM shifted GROUP BY ALL
)
SELECT from_gate, gate, to_gate, seen_day, in_shift_s, out_shift_s,
       (in_shift_s - out_shift_s) / 2 AS drift_s
FROM triples JOIN arriving USING (from_gate) JOIN leaving USING (gate, seen_day)
"""

SIGHTINGS_TIME_ORDER = f"""
WITH {SEEN_CTE}
SELECT row_number() OVER (
           ORDER BY seen_at NULLS LAST, received_at, plate NULLS LAST, gate NULLS LAST,
                    lane NULLS LAST, country NULLS LAST
       ) AS row_no, *
FROM seen
"""

DELIVERY_LAG_REPORT = f"""
WITH {_VALID_SIGHTINGS_CTE},
lags AS (
    SELECT gate, seen_at::DATE AS seen_day,
           date_diff('second', seen_at, date_trunc('second', received_at)) AS lag_s
    FROM located
)
SELECT gate, seen_day, count(*) AS sightings,
       list(lag_s ORDER BY lag_s)[(count(*) * 50 + 99) // 100] AS p50_lag_s,
       list(lag_s ORDER BY lag_s)[(count(*) * 99 + 99) // 100] AS p99_lag_s,
       max(lag_s) AS max_lag_s, count(*) FILTER (lag_s < 0) AS early_rows,
       count(*) FILTER (lag_s > 1200) AS late_rows
FROM lags
GROUP BY gate, seen_day
"""

WATERMARK_LOSS_AUDIT = f"""
WITH {_VALID_SIGHTINGS_CTE},
fronted AS (
    SELECT gate, seen_at, max(seen_at) OVER (
               ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS front
    FROM located
)
SELECT gate, limit_minutes, count(*) AS sightings,
       count(*) FILTER (seen_at < front - to_minutes(limit_minutes)) AS late_rows,
       late_rows / count(*) AS late_share
FROM (SELECT *, unnest([1, 5, 10, 20, 60]) AS limit_minutes FROM fronted)
GROUP BY gate, limit_minutes
"""
