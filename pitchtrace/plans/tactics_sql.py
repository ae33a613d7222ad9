"""Expected results of the tactical jobs, as DuckDB reference queries."""

from pitchtrace.tracking.terms_sql import (
    ATTACKING_POSITIONS,
    POSITIONS,
    STATES,
    TEAM_POSITIONS,
)

# An edge is on the convex hull if every other point lies to its left or on the edge itself.
TEAM_SHAPE_BY_FRAME = f"""
WITH {TEAM_POSITIONS},
points AS (
    SELECT DISTINCT match_id, frame, team_id,
           round(x * 1e6)::HUGEINT AS x, round(y * 1e6)::HUGEINT AS y
    FROM team_positions
),
edges AS (
    SELECT match_id, frame, team_id, a.x * b.y - b.x * a.y AS wedge
    FROM points a JOIN points b USING (match_id, frame, team_id)
    JOIN points c USING (match_id, frame, team_id)
    GROUP BY match_id, frame, team_id, a.x, a.y, b.x, b.y
    HAVING bool_and(CASE sign((b.x - a.x) * (c.y - a.y) - (b.y - a.y) * (c.x - a.x))
        WHEN 0 THEN (a.x - c.x) * (b.x - c.x) + (a.y - c.y) * (b.y - c.y) <= 0
        WHEN 1 THEN true ELSE false END)
),
hulls AS (SELECT match_id, frame, team_id, sum(wedge) / 2e12 AS area FROM edges GROUP BY ALL),
centred AS (
    SELECT *, avg(x) OVER team AS cx, avg(y) OVER team AS cy
    FROM team_positions WINDOW team AS (PARTITION BY match_id, frame, team_id)
)
SELECT match_id, frame, team_id, count(*) AS player_count,
       avg(x) AS centroid_x, avg(y) AS centroid_y,
       max(x) - min(x) AS length, max(y) - min(y) AS width,
       avg(sqrt((x - cx) ^ 2 + (y - cy) ^ 2)) AS stretch, coalesce(max(area), 0) AS hull_area
FROM centred LEFT JOIN hulls USING (match_id, frame, team_id) GROUP BY ALL
"""

MARKING_PAIRS = f"""
WITH {TEAM_POSITIONS},
nearest AS (
    SELECT match_id, a.trackable_object, b.trackable_object AS opponent,
           sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance
    FROM team_positions a JOIN team_positions b USING (match_id, frame)
    WHERE a.team_id <> b.team_id
    QUALIFY row_number() OVER (
        PARTITION BY match_id, frame, a.trackable_object ORDER BY round(distance, 6), opponent) = 1
)
SELECT match_id, trackable_object, opponent, count(*) AS frames, avg(distance) AS mean_distance,
       frames / sum(frames) OVER (PARTITION BY match_id, trackable_object) AS share
FROM nearest GROUP BY match_id, trackable_object, opponent
"""

PRESSURE_ON_CARRIER = f"""
WITH {TEAM_POSITIONS}, {STATES},
gaps AS (
    SELECT a.match_id, a.frame, carrier, a.team_id, b.trackable_object AS opponent,
           sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance
    FROM team_positions a JOIN states USING (match_id, frame)
    LEFT JOIN team_positions b
      ON b.match_id = a.match_id AND b.frame = a.frame AND b.team_id <> a.team_id
    WHERE a.trackable_object = carrier
)
SELECT match_id, frame, carrier, team_id,
       first(opponent ORDER BY round(distance, 6), opponent) AS nearest_opponent,
       first(distance ORDER BY round(distance, 6), opponent) AS nearest_distance,
       count(*) FILTER (round(distance, 6) <= 5) AS pressers
FROM gaps GROUP BY ALL
"""

SPACE_CONTROL = f"""
WITH {TEAM_POSITIONS},
contested AS (
    FROM team_positions QUALIFY count(DISTINCT team_id) OVER (PARTITION BY match_id, frame) > 1
),
owners AS (
    SELECT match_id, frame, floor(frame / 1200)::BIGINT AS window_id, spot, arg_min(team_id, (
        round(sqrt((x + 50 - 5 * (spot // 14)) ^ 2 + (y + 32.5 - 5 * (spot % 14)) ^ 2), 6),
        trackable_object)) AS team_id
    FROM (SELECT *, unnest(range(294)) AS spot FROM contested) GROUP BY ALL
),
windows AS (SELECT match_id, window_id, count(DISTINCT frame) AS frames FROM owners GROUP BY ALL)
SELECT match_id, window_id, team_id, frames, count(*) AS spots, count(*) / (294 * frames) AS share
FROM owners JOIN windows USING (match_id, window_id) GROUP BY match_id, window_id, team_id, frames
"""

PLAYER_HEATMAP = f"""
WITH {ATTACKING_POSITIONS}
SELECT *, frames / sum(frames) OVER (PARTITION BY trackable_object) AS share
FROM (
    SELECT trackable_object, floor(x / 5)::BIGINT AS cell_x, floor(y / 5)::BIGINT AS cell_y,
           count(*) AS frames
    FROM attacking_positions GROUP BY ALL
)
"""

AVERAGE_POSITIONS = f"""
WITH {TEAM_POSITIONS}, {STATES}
SELECT match_id, period, trackable_object, team_id, count(*) AS frames,
       avg(x) AS mean_x, avg(y) AS mean_y, median(x) AS median_x, median(y) AS median_y,
       sqrt(var_pop(x) + var_pop(y)) AS roaming
FROM team_positions JOIN states USING (match_id, frame) WHERE period IS NOT NULL GROUP BY ALL
"""

PLAYER_GROUPS_BY_FRAME = f"""
WITH RECURSIVE {POSITIONS},
links AS (
    SELECT match_id, frame, a.trackable_object AS one, b.trackable_object AS other
    FROM positions a JOIN positions b USING (match_id, frame)
    WHERE round(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2), 6) <= 5
),
reached AS (
    FROM links
    UNION
    SELECT r.match_id, r.frame, r.one, l.other
    FROM reached r JOIN links l ON l.match_id = r.match_id AND l.frame = r.frame AND l.one = r.other
)
SELECT match_id, frame, group_id, count(*) AS member_count, list(one ORDER BY one) AS members
FROM (SELECT match_id, frame, one, min(other) AS group_id FROM reached GROUP BY ALL)
GROUP BY ALL HAVING count(*) > 1
"""
