"""DuckDB SQL equivalents of the ``vehicles`` queries."""

from gantryflow.plans.inputs_sql import COUNTRY_CODE, PASSAGES_CTE, SEEN_CTE, STEPS_CTE

PLATE_SIGHTING_COUNTS = """
SELECT plate, count(*) AS sightings, count(gate) AS gate_filled, count(lane) AS lane_filled,
       count(seen_at) AS time_filled, count(country) AS country_filled
FROM sightings
WHERE plate IS NOT NULL
GROUP BY plate
"""

PLATE_TIMELINES = f"""
WITH {SEEN_CTE}, {STEPS_CTE}
SELECT plate, step_no, gate, seen_at, copies, previous_gate, gap_s FROM steps
"""

TOP_PLATES_DAILY = f"""
WITH {SEEN_CTE}
SELECT seen_day, row_number() OVER most_first::INTEGER AS rank_no, plate, sightings, gates
FROM (
    SELECT seen_at::DATE AS seen_day, plate, count(*) AS sightings, count(DISTINCT gate) AS gates
    FROM seen
    WHERE plate IS NOT NULL AND seen_at IS NOT NULL
    GROUP BY ALL
)
WINDOW most_first AS (PARTITION BY seen_day ORDER BY sightings DESC, plate)
QUALIFY rank_no <= 10
"""

TOP_PLATE_TRACE = f"""
WITH {SEEN_CTE}
SELECT plate, gate, lane, seen_at, country
FROM seen
WHERE plate = (
    SELECT plate FROM seen WHERE plate IS NOT NULL
    GROUP BY plate ORDER BY count(*) DESC, plate LIMIT 1
)
"""

PLATE_COUNTRY_RESOLVE = f"""
WITH tally AS (
    SELECT plate, code, count(code) AS votes
    FROM (SELECT plate, {COUNTRY_CODE} AS code FROM sightings WHERE plate IS NOT NULL)
    GROUP BY ALL
)
SELECT plate, first(code ORDER BY votes DESC, code) AS country, max(votes) AS votes,
       sum(votes)::BIGINT AS total_votes, count(code) AS codes
FROM tally
GROUP BY plate
"""

CLONED_PLATE_SUSPECTS = f"""
WITH {SEEN_CTE}, {STEPS_CTE}
SELECT plate, count(*) AS read_count, count(*) FILTER (jump) AS jumps,
       count(DISTINCT seen_at::DATE) FILTER (jump) AS jump_days,
       min(gap_s) FILTER (jump) AS shortest_gap_s, min(seen_at) FILTER (jump) AS first_jump_at
FROM (SELECT *, previous_gate <> gate AND gap_s < 60 AS jump FROM steps)
GROUP BY plate
HAVING jumps > 0
"""

REPEAT_SPEEDERS = f"""
WITH {SEEN_CTE}, {PASSAGES_CTE}
SELECT plate, count(*) AS passages, count(*) FILTER (speed_kmh > 130) AS speeding_passages,
       count(DISTINCT exited_at::DATE) FILTER (speed_kmh > 130) AS speeding_days,
       max(speed_kmh) AS top_speed_kmh, max(exited_at) FILTER (speed_kmh > 130) AS last_speeding_at
FROM passages
GROUP BY plate
HAVING speeding_days >= 2
"""

SPEEDING_OFFENCES = f"""
WITH {SEEN_CTE}, {PASSAGES_CTE},
days AS (
    SELECT entry_gate, exited_at::DATE AS day, median(travel_s) AS day_s FROM passages GROUP BY ALL
),
shortfalls AS (
    SELECT entry_gate, day, greatest(median(travel_s) - day_s, 0) AS shortfall_s
    FROM days JOIN passages USING (entry_gate)
    WHERE abs(exited_at::DATE - day) <= 7
    GROUP BY entry_gate, day, day_s
),
corrected AS (
    SELECT passages.*, max(shortfall_s) AS granted_s
    FROM passages JOIN shortfalls USING (entry_gate)
    WHERE day IN (entered_at::DATE, exited_at::DATE)
    GROUP BY ALL
),
judged AS (
    SELECT *, exited_at::DATE AS exit_day, length_km * 1000 / (travel_s + granted_s) * 3.6 AS kmh,
           kmh - greatest(kmh * 0.05, 5) AS charged_kmh
    FROM corrected
),
jumps AS (
    SELECT plate, seen_at::DATE AS exit_day FROM steps WHERE previous_gate <> gate AND gap_s < 60
)
SELECT plate, exit_day, count(*) OVER plate_day AS offences, speed_kmh, charged_kmh, exited_at,
       entry_gate, exit_gate
FROM judged ANTI JOIN jumps USING (plate, exit_day)
WHERE charged_kmh > 130 AND speed_kmh <= 250
WINDOW plate_day AS (PARTITION BY plate, exit_day)
QUALIFY row_number() OVER (plate_day ORDER BY charged_kmh DESC, exited_at DESC) = 1
"""

_LINKED_PLATES_CTE = f"""{SEEN_CTE}, {PASSAGES_CTE},
near AS (SELECT *, entered_at + to_seconds(unnest([-2, -1, 0, 1, 2])) AS near_at FROM passages),
linked AS (
    SELECT a.plate AS plate_a, b.plate AS plate_b, count(DISTINCT a.entry_gate) AS shared_segments,
           count(*) AS joint_passages, min(least(a.entered_at, b.entered_at)) AS first_together,
           max(greatest(a.exited_at, b.exited_at)) AS last_together
    FROM near a JOIN passages b ON a.entry_gate = b.entry_gate AND a.near_at = b.entered_at
    WHERE a.plate < b.plate AND abs(date_diff('second', a.exited_at, b.exited_at)) <= 2
    GROUP BY a.plate, b.plate
    HAVING shared_segments >= 3
)"""

CONVOY_PAIRS = f"WITH {_LINKED_PLATES_CTE} SELECT * FROM linked"

CONVOY_GROUPS = f"""
WITH RECURSIVE {_LINKED_PLATES_CTE},
edges AS (
    SELECT unnest([plate_a, plate_b]) AS plate, unnest([plate_b, plate_a]) AS other FROM linked
),
reached AS (
    SELECT plate, plate AS other FROM edges
    UNION
    SELECT reached.plate, edges.other FROM reached JOIN edges ON reached.other = edges.plate
)
SELECT plate, min(other) AS convoy_id, count(*) AS convoy_size FROM reached GROUP BY plate
"""
