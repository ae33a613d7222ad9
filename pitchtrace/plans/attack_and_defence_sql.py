"""DuckDB reference queries for the attack and defence reports."""

from pitchtrace.tracking.terms_sql import (
    ATTACKING_POSITIONS,
    BALLS,
    HOME_DIRECTION,
    PHASE,
    STATES,
    TEAM_POSITIONS,
)

PASS_EVENTS = f"""
WITH {ATTACKING_POSITIONS},
changes AS (
    SELECT match_id, lag(frame) OVER play AS from_frame, frame AS to_frame,
           lag(carrier) OVER play AS from_object, carrier AS to_object
    FROM states WHERE carrier IS NOT NULL WINDOW play AS (PARTITION BY match_id ORDER BY frame)
    QUALIFY from_object <> to_object AND to_frame - from_frame <= 50
),
given AS MATERIALIZED (
    SELECT c.*, team_id, x AS from_x, y AS from_y
    FROM changes c JOIN attacking_positions p
      ON p.match_id = c.match_id AND frame = from_frame AND p.trackable_object = from_object
),
passes AS MATERIALIZED (
    SELECT g.*, x AS to_x, y AS to_y, sqrt((x - from_x) ^ 2 + (y - from_y) ^ 2) AS length,
           x - from_x AS progress
    FROM given g JOIN attacking_positions p
      ON p.match_id = g.match_id AND frame = to_frame AND p.trackable_object = to_object
     AND p.team_id = g.team_id
)
SELECT p.*, count(*) FILTER (o.team_id <> p.team_id AND from_x < -x AND -x < to_x) AS bypassed
FROM passes p JOIN attacking_positions o ON o.match_id = p.match_id AND frame = from_frame
GROUP BY ALL
"""

FINAL_THIRD_ENTRIES = f"""
WITH {BALLS}, {STATES},
held AS (
    SELECT * REPLACE (x * direction AS x, y * direction AS y)
    FROM (
        SELECT match_id, frame, period, possession_group, carrier, x, y, {HOME_DIRECTION}
            * CASE possession_group WHEN 'home team' THEN 1 WHEN 'away team' THEN -1 END
            AS direction
        FROM balls JOIN states USING (match_id, frame) JOIN match_info USING (match_id)
    )
),
moves AS (
    SELECT *, CASE WHEN frame - lag(frame) OVER play <= 11 THEN lag(x) OVER play END AS last_x,
           sqrt((x - lag(x) OVER play) ^ 2 + (y - lag(y) OVER play) ^ 2) * 36
               / (frame - lag(frame) OVER play) AS kmh
    FROM held WHERE x IS NOT NULL
    WINDOW play AS (PARTITION BY match_id, period, possession_group ORDER BY frame)
)
SELECT match_id, frame, period, possession_group,
       CASE WHEN y > 9.16 THEN 'left' WHEN y < -9.16 THEN 'right' ELSE 'centre' END AS lane,
       CASE WHEN carrier IS NULL THEN 'pass' ELSE 'carry' END AS manner, carrier
FROM moves
QUALIFY last_x <= 17.5 AND x > 17.5 AND kmh <= 160 AND lag(
    CASE WHEN x > 17.5 THEN 'inside' WHEN x <= 16.5 OR last_x IS NULL THEN 'outside' END
    IGNORE NULLS
) OVER (PARTITION BY match_id, period, possession_group ORDER BY frame) = 'outside'
"""

PASSING_OPTIONS = f"""
WITH {TEAM_POSITIONS}, {STATES},
passers AS MATERIALIZED (
    FROM states JOIN team_positions USING (match_id, frame) WHERE trackable_object = carrier
),
lanes AS MATERIALIZED (
    SELECT match_id, frame, team_id, carrier, m.trackable_object AS team_mate, c.x, c.y,
           m.x - c.x AS dx, m.y - c.y AS dy
    FROM passers c JOIN team_positions m USING (match_id, frame, team_id) WHERE team_mate <> carrier
),
gaps AS (
    SELECT l.*, o.x - l.x AS ox, o.y - l.y AS oy,
           least(1, greatest(0, (ox * dx + oy * dy) / nullif(dx ^ 2 + dy ^ 2, 0))) AS along
    FROM lanes l LEFT JOIN team_positions o
      ON o.match_id = l.match_id AND o.frame = l.frame AND o.team_id <> l.team_id
),
open_lanes AS (
    SELECT match_id, carrier, team_mate, frame, sqrt(dx ^ 2 + dy ^ 2) AS length,
           min(sqrt((ox - along * dx) ^ 2 + (oy - along * dy) ^ 2)) AS gap
    FROM gaps GROUP BY ALL HAVING gap IS NULL OR round(gap, 6) > 2
)
SELECT match_id, carrier, team_mate, min(frame) AS first_frame, max(frame) AS last_frame,
       avg(length) AS mean_length, min(gap) AS clearance
FROM (
    SELECT *, frame - row_number() OVER (
        PARTITION BY match_id, carrier, team_mate ORDER BY frame) AS run
    FROM open_lanes
)
GROUP BY match_id, carrier, team_mate, run
"""

DEFENSIVE_LINE_HEIGHT = f"""
WITH {ATTACKING_POSITIONS},
keepers AS (
    SELECT match_id, trackable_object FROM players GROUP BY match_id, trackable_object
    HAVING min(nullif(player_role_name, 'Substitute')) = 'Goalkeeper'
),
lines AS (
    SELECT match_id, frame, team_id, min(x) AS back, max(x) AS front
    FROM attacking_positions ANTI JOIN keepers USING (match_id, trackable_object)
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT match_id, period, team_id, {PHASE} AS phase, count(*) AS frames, avg(back) AS line_x,
       avg(front - back) AS block_length
FROM (
    SELECT *, CASE possession_group
        WHEN 'home team' THEN home_team_id WHEN 'away team' THEN away_team_id END AS holder
    FROM lines JOIN states USING (match_id, frame) JOIN match_info USING (match_id)
)
GROUP BY ALL
"""

BALL_RECOVERY_TIME = f"""
WITH {STATES},
held AS (
    SELECT *, lag(possession_group) OVER play AS loser,
           coalesce(frame - lag(frame) OVER play > 11, true) AS restart
    FROM states WHERE period IS NOT NULL AND possession_group IS NOT NULL
    WINDOW play AS (PARTITION BY match_id, period ORDER BY frame)
),
losses AS (
    SELECT match_id, loser,
           CASE WHEN NOT lead(restart) OVER play THEN lead(frame) OVER play - frame END AS chase
    FROM held WHERE restart OR loser <> possession_group
    WINDOW play AS (PARTITION BY match_id, period ORDER BY frame) QUALIFY NOT restart
)
SELECT match_id, loser AS possession_group, count(*) AS losses, count(chase) AS recoveries,
       count(*) FILTER (chase <= 50) AS counter_presses, avg(chase) / 10 AS mean_seconds
FROM losses GROUP BY ALL
"""
