"""DuckDB SQL for the results of the position streaming jobs once all input has arrived."""

from pitchtrace.tracking.terms_sql import STEP_WINDOWS

STREAM_PLAYER_INTENSITY = f"""
WITH {STEP_WINDOWS}
SELECT match_id, trackable_object, count(*) AS steps, sum(distance) AS distance,
       max(total) AS peak_distance, max(frame) AS last_frame
FROM steps JOIN step_windows USING (match_id, trackable_object, frame) GROUP BY ALL
"""

STREAM_VISIBILITY_SESSIONS = """
WITH seen AS (
    SELECT DISTINCT match_id, t.trackable_object, frame
    FROM trackable_object t WHERE t.trackable_object IS NOT NULL
),
gaps AS (
    SELECT *, frame - lag(frame) OVER (
        PARTITION BY match_id, trackable_object ORDER BY frame) AS gap
    FROM seen
),
sessions AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (
        PARTITION BY match_id, trackable_object ORDER BY frame) AS session
    FROM gaps
)
SELECT match_id, trackable_object, min(frame) AS first_frame, max(frame) AS last_frame,
       count(*) AS frames
FROM sessions GROUP BY match_id, trackable_object, session
"""

STREAM_BALL_TERRITORY = """
SELECT match_id, period, possession_group,
       CASE WHEN x < -17.5 THEN 'left' WHEN x > 17.5 THEN 'right' ELSE 'middle' END AS third,
       count(DISTINCT frame) AS frames
FROM trackable_object JOIN timeframe USING (match_id, frame)
WHERE z IS NOT NULL AND period IS NOT NULL AND possession_group IS NOT NULL GROUP BY ALL
"""
