"""DuckDB SQL equivalents of the ``roads`` queries that have exact results."""

from gantryflow.plans.inputs_sql import (
    PASSAGES_CTE,
    SEEN_CTE,
    STEPS_CTE,
    TRIPS_CTE,
    slot,
)

SEGMENT_SPEED_PROFILE = f"""
WITH {SEEN_CTE}, {PASSAGES_CTE}
SELECT entry_gate, exit_gate, isodow(exited_at) >= 6 AS weekend,
       hour(exited_at)::INTEGER AS hour_of_day, count(*) AS passages,
       quantile_cont(speed_kmh, 0.15) AS p15_kmh, quantile_cont(speed_kmh, 0.5) AS p50_kmh,
       quantile_cont(speed_kmh, 0.85) AS p85_kmh
FROM passages
GROUP BY ALL
"""

SEGMENT_FLOW_DENSITY = f"""
WITH {SEEN_CTE}, {PASSAGES_CTE},
slots AS (
    SELECT exit_day + to_minutes(unnest(range(0, 1440, 10))) AS slot_start
    FROM (SELECT DISTINCT exited_at::DATE AS exit_day FROM passages)
),
series AS (SELECT *, unnest((SELECT list(slot_start) FROM slots)) AS slot_start FROM segments)
SELECT s.entry_gate, s.exit_gate, slot_start, count(plate) AS passages,
       count(plate) * 6 AS flow_per_h, s.length_km * 3600 / avg(travel_s) AS speed_kmh,
       flow_per_h / nullif(s.length_km * 3600 / avg(travel_s), 0) AS vehicles_per_km
FROM series s
LEFT JOIN passages p ON s.entry_gate = p.entry_gate AND slot_start = {slot("exited_at")}
GROUP BY s.entry_gate, s.exit_gate, s.length_km, slot_start
"""

SEGMENT_PEAK_LOAD = f"""
WITH {SEEN_CTE}, {PASSAGES_CTE},
changes AS (
    SELECT entry_gate, exit_gate, unnest([entered_at, exited_at]) AS moment,
           unnest([1, -1]) AS change
    FROM passages
),
loads AS (SELECT *, sum(change) OVER (PARTITION BY entry_gate ORDER BY moment) AS n FROM changes)
SELECT entry_gate, exit_gate, moment::DATE AS entry_day, count(*) AS passages,
       max(n)::BIGINT AS peak_vehicles, first(moment ORDER BY n DESC, moment) AS peak_at
FROM loads
WHERE change = 1
GROUP BY ALL
"""

CONGESTION_EPISODES = f"""
WITH {SEEN_CTE}, {PASSAGES_CTE},
jammed AS (
    SELECT entry_gate, exit_gate, {slot("exited_at")} AS slot_start, count(*) AS passages,
           sum(travel_s - usual_s) AS delay_s
    FROM (SELECT *, median(travel_s) OVER (PARTITION BY entry_gate) AS usual_s FROM passages)
    GROUP BY entry_gate, exit_gate, slot_start, usual_s
    HAVING median(travel_s) > 1.5 * usual_s
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entry_gate ORDER BY slot_start) AS n FROM jammed
)
SELECT entry_gate, exit_gate, min(slot_start) AS started_at,
       max(slot_start) + INTERVAL 10 MINUTES AS ended_at, sum(passages)::BIGINT AS passages,
       sum(delay_s) AS delay_s
FROM numbered
GROUP BY entry_gate, exit_gate, slot_start - to_minutes(10 * n)
"""


def _links_cte(min_gap_s: int) -> str:
    return f"""{SEEN_CTE}, {STEPS_CTE},
moves AS (
    SELECT plate, previous_gate AS from_gate, gate AS to_gate, gap_s
    FROM steps
    WHERE previous_gate <> gate AND gap_s BETWEEN {min_gap_s} AND 1199
),
links AS (
    SELECT from_gate, to_gate, from_plates, count(*) AS moves, count(DISTINCT plate) AS plates,
           median(gap_s) AS median_s
    FROM moves
    JOIN (SELECT from_gate, count(DISTINCT plate) AS from_plates FROM moves GROUP BY ALL)
    USING (from_gate)
    GROUP BY ALL
)"""


SEGMENT_DISCOVERY = f"""
WITH {_links_cte(1)}
SELECT from_gate, to_gate, moves, plates, plates / from_plates AS plate_share, median_s,
       CASE WHEN EXISTS (FROM segments WHERE entry_gate = from_gate AND exit_gate = to_gate)
            THEN 'segment'
            WHEN EXISTS (FROM segments WHERE entry_gate = to_gate AND exit_gate = from_gate)
            THEN 'reversed'
            ELSE 'missing'
       END AS listed
FROM links
"""

SEGMENT_LENGTH_CHECK = f"""
WITH {SEEN_CTE}, {PASSAGES_CTE},
medians AS (
    SELECT entry_gate, exit_gate, length_km, count(plate) AS passages, median(travel_s) AS median_s,
           length_km * 1000 / median_s * 3.6 AS speed_kmh
    FROM segments LEFT JOIN passages USING (entry_gate, exit_gate, length_km)
    GROUP BY entry_gate, exit_gate, length_km
)
SELECT *, median(speed_kmh) OVER () * median_s / 3600 AS implied_km,
       abs(length_km - implied_km) > 0.15 * implied_km AS suspect
FROM medians
"""

FASTEST_ROUTES = f"""
WITH RECURSIVE {_links_cte(60)},
used AS (FROM links WHERE plates >= 5 AND plates * 20 >= from_plates),
paths AS (
    SELECT from_gate, to_gate, median_s AS total_s, 1 AS hops FROM used
    UNION ALL
    SELECT p.from_gate, u.to_gate, min(total_s + median_s), hops + 1
    FROM paths p JOIN used u ON p.to_gate = u.from_gate
    WHERE hops < (SELECT count(DISTINCT from_gate) FROM used)
    GROUP BY p.from_gate, u.to_gate, hops
)
SELECT * FROM paths
WHERE from_gate <> to_gate
QUALIFY row_number() OVER (PARTITION BY from_gate, to_gate ORDER BY total_s, hops) = 1
"""

ORIGIN_DESTINATION_MATRIX = f"""
WITH {SEEN_CTE}, {TRIPS_CTE}
SELECT origin_gate, destination_gate, count(*) AS trips, count(DISTINCT plate) AS plates,
       median(date_diff('second', started_at, ended_at)) AS median_duration_s,
       count(*) / sum(count(*)) OVER (PARTITION BY origin_gate) AS origin_share
FROM trips
WHERE read_count > 1
GROUP BY origin_gate, destination_gate
"""

COMMUTER_ROUTES = f"""
WITH {SEEN_CTE}, {TRIPS_CTE},
habits AS (
    SELECT plate, origin_gate, destination_gate, count(*) AS n,
           count(DISTINCT started_at::DATE) >= 4 AS commutes
    FROM trips
    WHERE isodow(started_at) <= 5 AND origin_gate <> destination_gate
    GROUP BY ALL
)
SELECT origin_gate, destination_gate, sum(n)::BIGINT AS trips, count(*) AS plates,
       count(*) FILTER (commutes) AS commuters,
       coalesce(sum(n) FILTER (commutes), 0) / sum(n) AS commuter_share
FROM habits
GROUP BY ALL
"""

_ROUTES_CTE = """
routes AS (
    SELECT entry_gate AS from_gate, exit_gate AS to_gate, 1 AS hops, length_km AS route_km,
           [entry_gate, exit_gate] AS gates
    FROM segments
    WHERE entry_gate <> exit_gate
    UNION ALL
    SELECT from_gate, exit_gate, hops + 1, route_km + length_km, list_append(gates, exit_gate)
    FROM routes JOIN segments ON to_gate = entry_gate
    WHERE NOT list_contains(gates, exit_gate)
)"""

ROUTE_TRAVEL_TIMES = f"""
WITH RECURSIVE {SEEN_CTE}, {PASSAGES_CTE}, {_ROUTES_CTE},
drives AS (
    SELECT plate, entry_gate AS from_gate, 1 AS hops, travel_s, step_no FROM passages
    UNION ALL
    SELECT d.plate, from_gate, hops + 1, d.travel_s + p.travel_s, p.step_no
    FROM drives d JOIN passages p ON d.plate = p.plate AND d.step_no + 1 = p.step_no
)
SELECT from_gate, to_gate, hops, route_km, count(plate) AS drives, avg(travel_s) AS mean_travel_s
FROM routes LEFT JOIN drives USING (from_gate, hops)
GROUP BY ALL
"""

MISSED_GATE_FILL = f"""
WITH RECURSIVE {SEEN_CTE}, {STEPS_CTE}, {_ROUTES_CTE}
SELECT plate, whole.from_gate, previous_at AS from_seen_at, whole.to_gate,
       head.to_gate AS missed_gate, gap_s * head.route_km / nullif(whole.route_km, 0) AS offset_s
FROM steps
JOIN routes whole ON previous_gate = whole.from_gate AND gate = whole.to_gate
JOIN routes head ON head.from_gate = whole.from_gate AND head.hops < whole.hops
WHERE gap_s > 0 AND gap_s < whole.hops * 1200
"""

CORRIDOR_TRAVEL_TIMES = f"""
WITH RECURSIVE {SEEN_CTE}, {PASSAGES_CTE},
hourly AS (
    SELECT entry_gate, date_trunc('hour', entered_at) AS hour_start, median(travel_s) AS hour_s
    FROM passages GROUP BY ALL
),
overall AS (SELECT entry_gate, median(travel_s) AS usual_s FROM passages GROUP BY ALL),
walked AS (
    SELECT entry_gate AS from_gate, entry_gate AS to_gate, [entry_gate] AS gates,
           unnest((SELECT list(DISTINCT hour_start) FROM hourly)) AS depart_at, 0::DOUBLE AS total_s
    FROM segments
    WHERE entry_gate NOT IN (SELECT exit_gate FROM segments)
    UNION ALL
    SELECT from_gate, s.exit_gate, list_append(gates, s.exit_gate), depart_at,
           total_s + coalesce(hour_s, usual_s)
    FROM walked
    JOIN segments s ON s.entry_gate = to_gate AND NOT list_contains(gates, s.exit_gate)
    LEFT JOIN overall o ON o.entry_gate = to_gate
    LEFT JOIN hourly h
    ON h.entry_gate = to_gate AND hour_start = depart_at + to_hours(floor(total_s / 3600)::BIGINT)
)
SELECT from_gate, to_gate, depart_at, total_s
FROM walked
QUALIFY len(gates) = max(len(gates)) OVER (PARTITION BY from_gate)
"""
