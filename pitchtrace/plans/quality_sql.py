"""DuckDB reference queries for the data quality reports."""

from pitchtrace.tracking.terms_sql import HALVES, POSITIONS, STATES, VALID_CLOCK

MATCH_COVERAGE_REPORT = """
SELECT match_id, min(frame) AS first_frame, max(frame) AS last_frame,
       count(DISTINCT frame) AS frames,
       count(DISTINCT frame) FILTER (track_id IS NOT NULL) AS object_frames,
       count(DISTINCT frame) FILTER (z IS NOT NULL) AS ball_frames,
       count(DISTINCT frame) FILTER (timestamp IS NOT NULL) AS clock_frames,
       frames - count(DISTINCT frame) FILTER (track_id IS NULL) AS orphan_frames,
       count(track_id) AS object_rows,
       count(track_id) - count(trackable_object) AS anonymous_rows
FROM (FROM trackable_object UNION ALL BY NAME FROM timeframe) GROUP BY match_id
"""

FRAME_GAP_REPORT = """
WITH gaps AS (
    SELECT match_id, frame + 1 AS first_frame,
           lead(frame) OVER (PARTITION BY match_id ORDER BY frame) - 1 AS last_frame
    FROM (SELECT DISTINCT match_id, frame FROM trackable_object)
    QUALIFY last_frame >= first_frame
)
SELECT g.*, count(DISTINCT frame) AS empty_frames,
       last_frame - first_frame + 1 - empty_frames AS lost_frames
FROM gaps g
LEFT JOIN timeframe t ON t.match_id = g.match_id AND frame BETWEEN first_frame AND last_frame
GROUP BY g.match_id, first_frame, last_frame
"""

CLOCK_BREAKS = f"""
WITH ticks AS (
    SELECT match_id, period, frame, min(timestamp) AS timestamp
    FROM timeframe WHERE period IS NOT NULL AND {VALID_CLOCK} GROUP BY ALL
)
SELECT *, lag(frame) OVER half AS previous_frame, lag(timestamp) OVER half AS previous_timestamp,
       date_diff('millisecond', previous_timestamp::TIME, timestamp::TIME)
           - 100 * (frame - previous_frame) AS drift_ms
FROM ticks WINDOW half AS (PARTITION BY match_id, period ORDER BY frame) QUALIFY drift_ms <> 0
"""

IDENTITY_CONFLICTS = """
WITH seen AS (SELECT DISTINCT * FROM trackable_object),
clashes AS (
    SELECT match_id, trackable_object, frame, a.track_id,
           sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS separation,
           frame - dense_rank() OVER (PARTITION BY match_id, trackable_object ORDER BY frame) AS run
    FROM seen a JOIN seen b USING (match_id, trackable_object, frame)
    WHERE a.track_id <> b.track_id
)
SELECT match_id, trackable_object, min(frame) AS first_frame, max(frame) AS last_frame,
       count(DISTINCT track_id) AS tracks, max(separation) AS max_separation
FROM clashes GROUP BY match_id, trackable_object, run
"""

TRACK_QUALITY = """
WITH kept AS (
    SELECT match_id, track_id, frame, x, y, t.trackable_object AS who FROM trackable_object t
    QUALIFY row_number() OVER (PARTITION BY match_id, track_id, frame ORDER BY x, y, who) = 1
),
compared AS (
    SELECT *, who <> lag(who IGNORE NULLS) OVER track AS switched,
           lag(frame) OVER track = frame - 1
               AND sqrt((x - lag(x) OVER track) ^ 2 + (y - lag(y) OVER track) ^ 2) * 36 > 160
               AS jumped,
           count(who) OVER (PARTITION BY match_id, track_id, who) AS weight
    FROM kept WINDOW track AS (PARTITION BY match_id, track_id ORDER BY frame)
)
SELECT match_id, track_id, min(frame) AS first_frame, max(frame) AS last_frame,
       count(*) AS frames, count(*) - count(who) AS anonymous_frames,
       first(who ORDER BY weight DESC, who) AS main_object,
       count(*) FILTER (switched) AS identity_switches, count(*) FILTER (jumped) AS jumps
FROM compared GROUP BY ALL
"""

LINEUP_TRACKING_CHECK = """
WITH seen AS (
    SELECT match_id, t.trackable_object AS who, count(DISTINCT frame) AS frames
    FROM trackable_object t GROUP BY ALL
),
listed AS (
    SELECT match_id, trackable_object AS who, count(start_time) AS starts
    FROM players SEMI JOIN seen USING (match_id) GROUP BY ALL
)
SELECT match_id, who AS trackable_object,
       CASE WHEN frames IS NULL THEN if(starts > 0, 'not_seen', 'bench')
            WHEN starts IS NOT NULL THEN 'player'
            WHEN who = ball_trackable_object THEN 'ball'
            WHEN list_contains([r.trackable_object FOR r IN referees], who) THEN 'referee'
            ELSE 'unknown' END AS status,
       coalesce(frames, 0) AS frames
FROM (FROM seen FULL JOIN listed USING (match_id, who)) LEFT JOIN match_info USING (match_id)
WHERE who IS NOT NULL
"""

CAMERA_VIEW_CHECK = """
WITH views AS (
    SELECT match_id, frame, [a, c, e, g, a] AS xs, [b, d, f, h, b] AS ys,
           abs((e - a) * (h - d) - (g - c) * (f - b)) / 2 AS view_area
    FROM timeframe WHERE a + b + c + d + e + f + g + h IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, frame ORDER BY a, b, c, d, e, f, g, h) = 1
),
edges AS (
    SELECT match_id, frame, seen, xs[i] - x AS x0, ys[i] - y AS y0,
           xs[i + 1] - xs[i] AS dx, ys[i + 1] - ys[i] AS dy,
           (ys[i] > y) <> (ys[i + 1] > y) AND x0 - y0 * dx / dy > 0 AS crossed,
           if(dx = 0 AND dy = 0, 0,
              greatest(0, least(1, -(x0 * dx + y0 * dy) / (dx * dx + dy * dy)))) AS along
    FROM (
        SELECT *, unnest([1, 2, 3, 4]) AS i
        FROM (SELECT DISTINCT match_id, frame, x, y, t AS seen FROM trackable_object t)
        JOIN views USING (match_id, frame)
    )
),
placed AS (
    SELECT match_id, frame, seen, count(*) FILTER (crossed) % 2 = 0
               AND min(sqrt((x0 + along * dx) ^ 2 + (y0 + along * dy) ^ 2)) > 1e-6 AS beyond
    FROM edges GROUP BY ALL
)
SELECT match_id, frame, view_area, count(beyond) AS detections, count(*) FILTER (beyond) AS outside
FROM views LEFT JOIN placed USING (match_id, frame) GROUP BY ALL
"""


def _time_to_frame_sql(column: str) -> str:
    """Build SQL mapping a lineup time to a frame in the period, defaulting to its end frame."""
    frame_offset = rf"""CASE WHEN regexp_full_match({column}, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN 10 * epoch(TRY_CAST({column} AS TIME)) END"""
    return f"coalesce(CASE WHEN period > 1 OR {frame_offset} < 27000 THEN zero + {frame_offset} END, end_frame)"


PLAYER_SCREEN_TIME = f"""
WITH {POSITIONS}, {STATES}, {HALVES},
sheets AS (
    SELECT match_id, trackable_object, min(team_id) AS team_id,
           min(start_time) AS start_time, min(end_time) AS end_time
    FROM players WHERE trackable_object IS NOT NULL GROUP BY ALL
),
roll AS (
    SELECT match_id, trackable_object, team_id, x IS NOT NULL AS seen,
           frame >= {_time_to_frame_sql("start_time")} AND frame < {_time_to_frame_sql("end_time")} AS playing
    FROM sheets JOIN halves USING (match_id) JOIN states USING (match_id, period)
    LEFT JOIN positions USING (match_id, trackable_object, frame)
    WHERE team_id IS NOT NULL
)
SELECT match_id, trackable_object, team_id, count(*) FILTER (playing) AS frames_on_pitch,
       count(*) FILTER (playing AND seen) AS frames_seen,
       count(*) FILTER (NOT playing) AS stray_frames,
       frames_seen / nullif(frames_on_pitch, 0) AS share
FROM roll WHERE playing OR seen GROUP BY match_id, trackable_object, team_id
"""
