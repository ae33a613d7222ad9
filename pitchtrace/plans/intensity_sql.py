"""DuckDB SQL reference queries for the intensity jobs."""

from pitchtrace.tracking.terms_sql import (
    PATHS,
    STEP_WINDOWS,
    STEPS,
    VALID_CLOCK,
    shift_clock_sql,
)

_CLOCKS = f"""clocks AS (
    SELECT match_id, frame, min(timestamp)[:8] || '.00' AS timestamp
    FROM timeframe WHERE {VALID_CLOCK} GROUP BY ALL
)"""

MOST_INTENSE_FIVE_MINUTES = f"""
WITH {PATHS}, {_CLOCKS},
peaks AS (
    SELECT DISTINCT match_id, trackable_object, frame,
           max(window_distance) OVER (PARTITION BY match_id, trackable_object) AS max_distance
    FROM paths QUALIFY window_distance >= max_distance - 1e-6
)
SELECT match_id, trackable_object, frame, timestamp, max_distance, frame + 3000 AS final_frame,
       {shift_clock_sql(300)} AS final_timestamp
FROM peaks LEFT JOIN clocks USING (match_id, frame)
"""

PLAYER_POSITIONS_WITH_CLOCK = f"""
WITH {_CLOCKS}
SELECT match_id, frame, track_id, t.trackable_object, x, y, timestamp
FROM trackable_object t LEFT JOIN clocks USING (match_id, frame) WHERE z IS NULL
"""

STEP_DISTANCE = f"""
WITH {PATHS} SELECT match_id, trackable_object, frame, track_id, x, y, distance FROM paths
"""

ROLLING_DISTANCE = f"""
WITH {PATHS} SELECT match_id, trackable_object, frame, x, y, window_distance FROM paths
"""

PEAK_DEMAND_CURVE = f"""
WITH {STEPS},
windows AS (
    SELECT *, sum(distance) OVER (
        PARTITION BY match_id, trackable_object, minutes ORDER BY frame
        RANGE BETWEEN CURRENT ROW AND 600 * minutes FOLLOWING) AS total
    FROM (SELECT *, unnest([1, 2, 5, 10]) AS minutes FROM steps)
)
SELECT match_id, trackable_object, minutes, max(total) AS peak_distance, min(frame) AS start_frame
FROM (
    FROM windows
    QUALIFY total >= max(total) OVER (PARTITION BY match_id, trackable_object, minutes) - 1e-6
)
GROUP BY ALL
"""


def _earliest_peak_sql(windows_cte: str) -> str:
    return f"""
    SELECT match_id, trackable_object, min(frame) AS peak, arg_min(total, frame) AS distance
    FROM (
        FROM {windows_cte}
        QUALIFY total >= max(total) OVER (PARTITION BY match_id, trackable_object) - 1e-6
    )
    GROUP BY ALL"""


def _non_overlapping_windows_sql(windows_cte: str, peaks_cte: str) -> str:
    return f"""
    SELECT w.* FROM {windows_cte} w JOIN {peaks_cte} USING (match_id, trackable_object)
    WHERE frame + 3000 < peak OR peak + 3000 < frame"""


POST_PEAK_DROP = f"""
WITH {STEP_WINDOWS}, peaks AS ({_earliest_peak_sql("step_windows")})
SELECT match_id, trackable_object, peak AS peak_frame,
       sum(s.distance) FILTER (frame <= peak + 3000) AS peak_distance,
       sum(s.distance) FILTER (frame > peak + 3000) AS next_distance,
       avg(kmh) FILTER (frame <= peak + 3000) AS peak_kmh,
       avg(kmh) FILTER (frame > peak + 3000) AS next_kmh
FROM peaks JOIN steps s USING (match_id, trackable_object)
WHERE frame BETWEEN peak AND peak + 6001
GROUP BY match_id, trackable_object, peak HAVING next_distance IS NOT NULL
"""

TOP_INTENSE_INTERVALS = f"""
WITH {STEP_WINDOWS},
first_picks AS ({_earliest_peak_sql("step_windows")}),
after_first AS ({_non_overlapping_windows_sql("step_windows", "first_picks")}),
second_picks AS ({_earliest_peak_sql("after_first")}),
after_second AS ({_non_overlapping_windows_sql("after_first", "second_picks")}),
third_picks AS ({_earliest_peak_sql("after_second")})
SELECT match_id, trackable_object, place, peak AS start_frame, peak + 3000 AS final_frame, distance
FROM (
    SELECT 1 AS place, * FROM first_picks
    UNION ALL SELECT 2, * FROM second_picks
    UNION ALL SELECT 3, * FROM third_picks
)
"""
