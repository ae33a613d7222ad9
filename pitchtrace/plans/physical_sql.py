"""DuckDB SQL reference queries for the physical performance reports."""

from pitchtrace.tracking.terms_sql import (
    HALVES,
    POSSESSION_TEAMS,
    PHASE,
    SQUADS,
    STATES,
    STEPS,
    VALID_CLOCK,
)

PLAYER_MATCH_REPORT = f"""
WITH {STEPS},
listed AS (
    SELECT match_id, trackable_object, min(team_id) AS team_id, min(id) AS player_id,
           min(last_name) AS last_name
    FROM players GROUP BY ALL
),
totals AS (
    SELECT match_id, trackable_object, count(*) / 10 AS seconds, sum(distance) AS distance,
           max(kmh) AS top_kmh
    FROM steps GROUP BY ALL
)
SELECT listed.*, seconds, distance, 60 * distance / seconds AS metres_per_minute, top_kmh,
       rank() OVER (
           PARTITION BY match_id, team_id ORDER BY round(distance, 6) DESC)::INT AS team_rank
FROM listed JOIN totals USING (match_id, trackable_object) WHERE team_id IS NOT NULL
"""

SPEED_ZONE_DISTANCE = f"""
WITH {STEPS}, {STATES}
SELECT match_id, trackable_object, coalesce(period, 0) AS period,
       CASE WHEN kmh < 7 THEN 'walk' WHEN kmh < 15 THEN 'jog' WHEN kmh < 20 THEN 'run'
            WHEN kmh < 25 THEN 'high_speed' ELSE 'sprint' END AS zone,
       count(*) AS steps, sum(distance) AS distance
FROM steps LEFT JOIN states USING (match_id, frame) GROUP BY ALL
"""

DISTANCE_BY_POSSESSION = f"""
WITH {STEPS}, {SQUADS}, {POSSESSION_TEAMS}
SELECT match_id, trackable_object, {PHASE} AS phase, team_id,
       count(*) AS steps, sum(distance) AS distance
FROM steps JOIN squads USING (match_id, trackable_object) LEFT JOIN holders USING (match_id, frame)
GROUP BY ALL
"""

SPRINT_DETECTION = f"""
WITH {STEPS},
fast AS (
    SELECT *,
           frame - row_number() OVER (PARTITION BY match_id, trackable_object ORDER BY frame) AS run
    FROM steps WHERE kmh >= 25
),
sprints AS (
    SELECT match_id, trackable_object, min(frame) AS first_frame, max(frame) AS last_frame,
           sum(distance) AS distance, max(kmh) AS top_kmh
    FROM fast GROUP BY match_id, trackable_object, run HAVING count(*) >= 10
)
SELECT *, first_frame - lag(last_frame) OVER (
    PARTITION BY match_id, trackable_object ORDER BY first_frame) AS recovery_frames
FROM sprints
"""

ACCELERATION_EFFORTS = f"""
WITH {STEPS},
measured AS (
    SELECT b.match_id, b.trackable_object, b.frame,
           round((b.distance / 0.1 - a.distance / 0.1) / 0.5, 6) AS value,
           CASE WHEN value >= 3 THEN 'up' WHEN value <= -3 THEN 'down' END AS effort
    FROM steps a JOIN steps b
      ON a.match_id = b.match_id AND a.trackable_object = b.trackable_object
     AND a.frame + 5 = b.frame
),
runs AS (
    SELECT match_id, trackable_object, effort, run, count(*) AS frames
    FROM (
        SELECT *, frame - row_number() OVER (
            PARTITION BY match_id, trackable_object, effort ORDER BY frame) AS run
        FROM measured
    )
    GROUP BY ALL
)
SELECT match_id, trackable_object, sum(frames)::BIGINT AS measured_frames,
       count(*) FILTER (effort = 'up' AND frames >= 3) AS accelerations,
       count(*) FILTER (effort = 'down' AND frames >= 3) AS decelerations
FROM runs GROUP BY ALL
"""

RUNNING_BY_QUARTER_HOUR = f"""
WITH {STEPS}, {HALVES},
clocks AS (
    SELECT match_id, frame, min(period) AS noted, min(timestamp) FILTER ({VALID_CLOCK}) AS clock
    FROM timeframe GROUP BY match_id, frame
),
timed AS (
    SELECT *, coalesce(clock[1:2]::INT * 60 + clock[4:5]::INT, (frame - zero) / 600) AS minutes
    FROM steps LEFT JOIN clocks USING (match_id, frame) JOIN halves USING (match_id)
    WHERE period IS NOT NULL
      AND coalesce(period = noted, start_frame <= frame AND frame < end_frame)
    QUALIFY period = min(period) OVER (PARTITION BY match_id, frame)
)
SELECT match_id, trackable_object, period, floor(minutes / 15)::BIGINT * 15 AS from_minute,
       count(*) / 10 AS seconds, sum(distance) AS distance,
       sum(CASE WHEN kmh >= 20 THEN distance ELSE 0 END) AS high_speed_distance,
       600 * avg(distance) AS metres_per_minute
FROM timed GROUP BY ALL
"""
