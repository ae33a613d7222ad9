"""DuckDB reference queries for the match redelivery jobs."""

from pitchtrace.sources.inbox_sql import DELIVERED_LINES

_VERSIONS = f"""{DELIVERED_LINES},
versions AS (
    SELECT false AS delivered, match_id, frame, track_id, t.trackable_object, x, y, z
    FROM trackable_object t
    UNION ALL SELECT true, match_id, frame, track_id, trackable_object, x, y, z FROM new_objects
)"""

_DEDUP_FILTER = """trackable_object IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY delivered, match_id, trackable_object, frame ORDER BY track_id, x, y) = 1"""

COMPARE_REDELIVERED_MATCHES = f"""
WITH {_VERSIONS},
places AS (FROM versions WHERE {_DEDUP_FILTER}),
compared AS (
    SELECT match_id, trackable_object, a.x AS old_x, b.x AS new_x,
           sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS shift
    FROM (FROM places WHERE NOT delivered) a
    FULL JOIN (FROM places WHERE delivered) b USING (match_id, trackable_object, frame)
)
SELECT match_id, trackable_object, count(shift) AS shared_frames,
       count(*) - count(new_x) AS lost_frames, count(*) - count(old_x) AS gained_frames,
       avg(shift) AS mean_shift, max(shift) AS max_shift
FROM compared
WHERE match_id IN (SELECT match_id FROM new_frames INTERSECT SELECT match_id FROM trackable_object)
GROUP BY ALL
"""

REFRESH_PLAYER_TOTALS = f"""
WITH {_VERSIONS},
places AS (FROM versions WHERE z IS NULL AND {_DEDUP_FILTER}),
steps AS (
    SELECT delivered, match_id, trackable_object, b.frame,
           sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS step
    FROM places a JOIN places b USING (delivered, match_id, trackable_object)
    WHERE a.frame + 1 = b.frame AND step * 36 <= 40
),
windows AS (
    SELECT *, delivered OR match_id NOT IN (SELECT match_id FROM new_frames) AS stays,
           sum(step) OVER (PARTITION BY delivered, match_id, trackable_object ORDER BY frame
                           RANGE BETWEEN CURRENT ROW AND 3000 FOLLOWING) AS total
    FROM steps
)
SELECT trackable_object, count(DISTINCT match_id) FILTER (stays) AS match_count,
       coalesce(sum(step) FILTER (stays), 0) AS distance,
       max(total) FILTER (stays) AS peak_distance,
       coalesce(sum(step) FILTER (NOT delivered), 0) AS previous_distance,
       max(total) FILTER (NOT delivered) AS previous_peak
FROM windows GROUP BY ALL
"""
