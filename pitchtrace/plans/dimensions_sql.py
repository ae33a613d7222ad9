"""DuckDB reference queries for the dimension jobs."""

DEDUPLICATE_DIMENSIONS = """
WITH spelled AS (
    SELECT 'stadiums' AS dimension, id, trim(name, ' ') AS name FROM stadiums
    UNION ALL SELECT 'teams', id, trim(name, ' ') FROM teams
    UNION ALL SELECT 'competition', id, trim(name, ' ') FROM competition
    UNION ALL SELECT 'coaches', id, concat_ws(' ',
        nullif(trim(first_name, ' '), ''), nullif(trim(last_name, ' '), '')) FROM coaches
),
variants AS (
    SELECT dimension, id, nullif(name, '') AS spelling, count(*) AS mentions
    FROM spelled WHERE id IS NOT NULL GROUP BY ALL
)
SELECT dimension, id,
       first(spelling ORDER BY mentions DESC, spelling) FILTER (spelling IS NOT NULL) AS name,
       count(spelling) AS spellings, sum(mentions)::BIGINT AS source_rows
FROM variants GROUP BY ALL
"""

PLAYER_TEAM_HISTORY = """
WITH appearances AS (
    SELECT p.id AS player_id, match_id, make_timestamp(epoch_us(date_time)) AS kick_off,
           min(team_id) AS team_id
    FROM players p JOIN match_info USING (match_id)
    WHERE p.id IS NOT NULL AND team_id IS NOT NULL AND date_time IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY kick_off, match_id) AS nth,
           row_number() OVER (PARTITION BY player_id, team_id ORDER BY kick_off, match_id) AS mth
    FROM appearances
),
runs AS (
    SELECT player_id, team_id, min(nth) AS nth, min(kick_off) AS valid_from,
           count(*) AS appearances
    FROM numbered n GROUP BY player_id, team_id, n.nth - mth
)
SELECT player_id, row_number() OVER career AS spell, team_id, valid_from,
       lead(valid_from) OVER career AS valid_to, appearances
FROM runs WINDOW career AS (PARTITION BY player_id ORDER BY nth)
"""
