"""DuckDB reference queries for the cleaning jobs."""

from pitchtrace.tracking.terms_sql import POSITIONS

FILL_SHORT_GAPS = f"""
WITH {POSITIONS},
gaps AS (
    SELECT *, lead(frame) OVER path - frame AS gap,
           lead(x) OVER path - x AS dx, lead(y) OVER path - y AS dy
    FROM positions WINDOW path AS (PARTITION BY match_id, trackable_object ORDER BY frame)
)
SELECT *, false AS filled FROM positions
UNION ALL
SELECT match_id, trackable_object, frame + n, x + dx * n / gap, y + dy * n / gap, true
FROM (SELECT *, unnest(range(1, gap)) AS n FROM gaps WHERE gap BETWEEN 2 AND 10)
"""

RESAMPLE_PER_SECOND = """
SELECT match_id, trackable_object, floor(frame / 10)::BIGINT AS video_second,
       count(*) AS samples, avg(x) AS x, avg(y) AS y, avg(z) AS z
FROM (
    FROM trackable_object t WHERE t.trackable_object IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id, t.trackable_object, frame ORDER BY track_id, x, y, z) = 1
)
GROUP BY ALL
"""

FILTER_TRACK_NOISE = f"""
WITH RECURSIVE {POSITIONS},
filtered AS (
    SELECT match_id, trackable_object, frame, x AS smooth_x, y AS smooth_y,
           0::DOUBLE AS velocity_x, 0::DOUBLE AS velocity_y
    FROM positions
    QUALIFY lag(frame) OVER (PARTITION BY match_id, trackable_object ORDER BY frame)
        IS DISTINCT FROM frame - 1
    UNION ALL
    SELECT match_id, trackable_object, frame, px + 0.5 * (x - px), py + 0.5 * (y - py),
           velocity_x + 1.5 * (x - px), velocity_y + 1.5 * (y - py)
    FROM (
        SELECT * REPLACE (frame + 1 AS frame),
               smooth_x + 0.1 * velocity_x AS px, smooth_y + 0.1 * velocity_y AS py
        FROM filtered
    ) JOIN positions USING (match_id, trackable_object, frame)
)
FROM filtered
"""

STITCH_TRACKS = """
WITH RECURSIVE tracks AS (
    SELECT match_id, track_id, min(frame) AS first_frame, max(frame) AS last_frame,
           first([x, y] ORDER BY frame, x, y) AS head,
           first([x, y] ORDER BY frame DESC, x, y) AS tail
    FROM trackable_object WHERE z IS NULL GROUP BY ALL
),
possible AS (
    SELECT match_id, a.track_id AS earlier, b.track_id AS later,
           round(list_distance(a.tail, b.head), 6) AS gap
    FROM tracks a JOIN tracks b USING (match_id)
    WHERE b.first_frame - a.last_frame BETWEEN 1 AND 10 AND gap <= 3
),
links AS (
    FROM possible
    QUALIFY row_number() OVER (PARTITION BY match_id, earlier ORDER BY gap, later) = 1
        AND row_number() OVER (PARTITION BY match_id, later ORDER BY gap, earlier) = 1
),
chains AS (
    SELECT t.match_id, track_id, track_id AS chain_id, 1::BIGINT AS place
    FROM tracks t ANTI JOIN links l ON l.match_id = t.match_id AND later = track_id
    UNION ALL
    SELECT c.match_id, later, chain_id, place + 1
    FROM chains c JOIN links l ON l.match_id = c.match_id AND earlier = track_id
)
SELECT *, count(*) OVER (PARTITION BY match_id, chain_id) AS chain_length FROM chains
"""
