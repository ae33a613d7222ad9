"""DuckDB reference queries for the cross-match reports."""

from pitchtrace.tracking.terms_sql import SQUADS, STEP_WINDOWS, STEPS

SEASON_INTENSITY_LEADERS = f"""
WITH {STEP_WINDOWS},
peaks AS (
    SELECT competition_edition_id, trackable_object, match_id, max(total) AS peak_distance
    FROM step_windows SEMI JOIN players USING (match_id, trackable_object)
    JOIN match_info USING (match_id)
    WHERE competition_edition_id IS NOT NULL GROUP BY ALL
),
bests AS (
    SELECT *, count(*) OVER (PARTITION BY competition_edition_id, trackable_object) AS match_count
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY competition_edition_id, trackable_object
        ORDER BY round(peak_distance, 6) DESC, match_id) = 1
)
SELECT competition_edition_id,
       row_number() OVER (PARTITION BY competition_edition_id
           ORDER BY round(peak_distance, 6) DESC, trackable_object)::INT AS place,
       trackable_object, match_id, peak_distance, match_count
FROM bests QUALIFY place <= 10
"""

DISTANCE_ROLLUP = f"""
WITH {STEPS}, {SQUADS},
runs AS (
    SELECT *, competition_edition_competition_id AS competition_id,
           competition_edition_id AS edition_id
    FROM steps JOIN squads USING (match_id, trackable_object) LEFT JOIN match_info USING (match_id)
)
SELECT CASE grouping(competition_id, edition_id, team_id)
           WHEN 0 THEN 'team' WHEN 1 THEN 'edition' WHEN 3 THEN 'competition' ELSE 'all'
       END AS level,
       competition_id, edition_id, team_id,
       count(DISTINCT match_id) AS match_count, count(DISTINCT trackable_object) AS player_count,
       fsum(distance) AS distance, fsum(if(kmh >= 20, distance, 0)) AS high_speed_distance
FROM runs GROUP BY ROLLUP (competition_id, edition_id, team_id) HAVING count(*) > 0
"""

ACUTE_CHRONIC_LOAD = f"""
WITH {STEPS},
days AS (
    SELECT trackable_object, make_timestamp(epoch_us(date_time))::DATE AS match_date,
           sum(distance) AS day_distance
    FROM steps SEMI JOIN players USING (match_id, trackable_object) JOIN match_info USING (match_id)
    WHERE date_time IS NOT NULL GROUP BY ALL
)
SELECT d.*, sum(e.day_distance) FILTER (d.match_date - e.match_date < 7) AS acute,
       sum(e.day_distance) / 4 AS chronic, acute / nullif(chronic, 0) AS ratio
FROM days d JOIN days e USING (trackable_object)
WHERE d.match_date - e.match_date BETWEEN 0 AND 27
GROUP BY d.trackable_object, d.match_date, d.day_distance
"""

# Sorted speeds per object: the exact distribution whose quantiles approx_speed_percentiles estimates.
SORTED_SPEEDS = """
WITH kept AS (
    FROM trackable_object t WHERE t.trackable_object IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id, t.trackable_object, frame ORDER BY track_id, x, y) = 1
)
SELECT a.trackable_object, list_sort(list(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) * 36)) AS speeds
FROM kept a JOIN kept b
  ON a.match_id = b.match_id AND a.trackable_object = b.trackable_object AND a.frame + 1 = b.frame
GROUP BY ALL
"""

# The exact distinct counts that approx_ground_covered estimates.
EXACT_GROUND_COVERED = """
SELECT t.trackable_object, count(DISTINCT match_id) AS match_count,
       count(DISTINCT (floor(x)::BIGINT, floor(y)::BIGINT)) AS cells
FROM trackable_object t WHERE t.trackable_object IS NOT NULL GROUP BY ALL
"""
