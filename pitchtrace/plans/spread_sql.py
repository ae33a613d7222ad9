"""Expected results of the spread jobs, as DuckDB reference queries."""

from pitchtrace.tracking.terms_sql import (
    POSSESSION_TEAMS,
    PAIRS,
    PHASE,
    STEPS,
    TEAM_POSITIONS,
    shift_clock_sql,
    build_pairs_cte,
)

HIGHEST_SPREAD_TWO_MINUTES = f"""
WITH {PAIRS},
widest AS (
    SELECT match_id, window_id, fsum(distance) AS max_distance,
           min(frame) AS initial_frame, max(frame) AS final_frame
    FROM pairs GROUP BY match_id, window_id
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY round(max_distance, 3) DESC, window_id) = 1
),
clocks AS (
    SELECT match_id, frame AS initial_frame, min(timestamp) AS timestamp
    FROM timeframe GROUP BY ALL
)
SELECT widest.*, timestamp AS initial_timestamp, {shift_clock_sql(120)} AS final_timestamp
FROM widest LEFT JOIN clocks USING (match_id, initial_frame)
"""

PAIR_DISTANCE = (
    f"WITH {PAIRS} SELECT match_id, frame, object_a, object_b, distance FROM pairs"
)

SLIDING_HIGHEST_SPREAD = f"""
WITH {PAIRS},
windows AS (
    SELECT match_id, frame AS initial_frame, max(frame) OVER ahead AS final_frame,
           count(*) OVER ahead AS frames, sum(total) OVER ahead AS max_distance
    FROM (SELECT match_id, frame, sum(distance) AS total FROM pairs GROUP BY ALL)
    WINDOW ahead AS (
        PARTITION BY match_id ORDER BY frame RANGE BETWEEN CURRENT ROW AND 1199 FOLLOWING)
)
FROM (FROM windows QUALIFY max_distance >= max(max_distance) OVER (PARTITION BY match_id) - 1e-3)
QUALIFY initial_frame = min(initial_frame) OVER (PARTITION BY match_id)
"""

TEAM_SPREAD_BY_POSSESSION = f"""
WITH {TEAM_POSITIONS}, {POSSESSION_TEAMS}
SELECT match_id, team_id, floor(frame / 1200)::BIGINT AS window_id, {PHASE} AS phase,
       count(*) AS pairs, avg(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2)) AS mean_distance
FROM team_positions a JOIN team_positions b USING (match_id, frame, team_id)
LEFT JOIN holders USING (match_id, frame)
WHERE a.trackable_object < b.trackable_object GROUP BY ALL
"""

SPREAD_INTENSITY_CORRELATION = f"""
WITH {STEPS}, {build_pairs_cte("positions")}
SELECT match_id, count(*) AS frames, avg(spread) AS mean_spread, avg(kmh) AS mean_kmh,
       CASE WHEN count(*) >= 3 AND stddev_pop(spread) >= 1e-4 AND stddev_pop(kmh) >= 1e-4
            THEN corr(spread, kmh) END AS correlation
FROM (SELECT match_id, frame, avg(distance) AS spread FROM pairs GROUP BY ALL)
JOIN (SELECT match_id, frame, avg(kmh) AS kmh FROM steps GROUP BY ALL) USING (match_id, frame)
GROUP BY ALL
"""

# The exact values that approx_window_spread estimates.
EXACT_WINDOW_MEANS = f"""
WITH {PAIRS}
SELECT match_id, window_id, count(DISTINCT frame) AS frames, avg(distance) AS mean_distance,
       min(distance) AS shortest, max(distance) AS longest
FROM pairs GROUP BY ALL
"""
