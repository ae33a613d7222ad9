"""DuckDB SQL reference queries for the merge and upsert jobs."""

from pitchtrace.sources.inbox_sql import DELIVERED_DOCUMENTS, DELIVERED_LINES

REPLACE_REDELIVERED_MATCHES = f"""
WITH {DELIVERED_LINES},
old_rows AS (
    SELECT match_id, NULL::DOUBLE AS size FROM timeframe
    UNION ALL SELECT match_id, abs(x) + abs(y) FROM trackable_object
),
new_rows AS (
    SELECT match_id, NULL::DOUBLE AS size FROM new_frames
    UNION ALL SELECT match_id, abs(x) + abs(y) FROM new_objects
),
totals AS (
    SELECT match_id, count(*) - count(size) AS frame_rows, count(size) AS object_rows,
           coalesce(sum(size), 0) AS position_sum
    FROM (FROM new_rows UNION ALL FROM old_rows ANTI JOIN new_rows USING (match_id))
    GROUP BY ALL
)
SELECT match_id,
       CASE WHEN match_id NOT IN (SELECT match_id FROM new_rows) THEN 'kept'
            WHEN match_id IN (SELECT match_id FROM old_rows) THEN 'replaced'
            ELSE 'added' END AS action,
       frame_rows, object_rows, position_sum
FROM totals
"""

UPSERT_TIMEFRAME = f"""
WITH {DELIVERED_LINES}
SELECT * EXCLUDE (line_no), if(
    EXISTS (FROM timeframe t WHERE t.match_id = n.match_id AND t.frame = n.frame),
    'updated', 'inserted') AS action
FROM new_frames n QUALIFY line_no = max(line_no) OVER (PARTITION BY match_id, frame)
UNION ALL
SELECT *, 'kept' FROM timeframe ANTI JOIN new_frames USING (match_id, frame)
"""

MERGE_LINEUPS = f"""
WITH {DELIVERED_DOCUMENTS},
own_sheets AS (FROM sheets WHERE r.id::VARCHAR = match_id),
entries AS (
    FROM (
        SELECT true AS delivered, match_id, p.id, p.team_id, p.trackable_object, p.number
        FROM (SELECT match_id, unnest(r.players) AS p FROM own_sheets)
        UNION ALL
        SELECT false, match_id, id, team_id, trackable_object, number
        FROM players SEMI JOIN own_sheets USING (match_id)
    )
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY delivered, match_id, id ORDER BY team_id, trackable_object, number) = 1
)
SELECT match_id, id AS player_id,
       CASE WHEN count(*) OVER player = 2 THEN 'updated' WHEN delivered THEN 'inserted'
            ELSE 'deleted' END AS change,
       team_id, trackable_object, number
FROM entries
WINDOW player AS (PARTITION BY match_id, id)
QUALIFY count(*) OVER (PARTITION BY match_id, id, team_id, trackable_object, number) = 1
    AND delivered = max(delivered) OVER player
"""

MERGE_TEAM_DIMENSION = f"""
WITH {DELIVERED_DOCUMENTS},
mentions AS (
    SELECT home_team_id AS team_id, home_team_name AS name, home_team_acronym AS acronym,
           make_timestamp(epoch_us(date_time)) AS as_of, 0 AS delivered, match_id, 1 AS home
    FROM match_info
    UNION ALL
    SELECT away_team_id, away_team_name, away_team_acronym,
           make_timestamp(epoch_us(date_time)), 0, match_id, 0
    FROM match_info
    UNION ALL SELECT unnest(r.home_team), kick_off, 1, match_id, 1 FROM sheets
    UNION ALL SELECT unnest(r.away_team), kick_off, 1, match_id, 0 FROM sheets
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY team_id
        ORDER BY as_of DESC NULLS LAST, delivered DESC, match_id DESC, home DESC) AS age
    FROM mentions WHERE team_id IS NOT NULL
),
kept AS (FROM ranked WHERE delivered = 0 QUALIFY age = min(age) OVER (PARTITION BY team_id))
SELECT team_id, n.name, n.acronym, n.as_of,
       CASE WHEN o.age IS NULL THEN 'inserted'
            WHEN n.name IS DISTINCT FROM o.name OR n.acronym IS DISTINCT FROM o.acronym
            THEN 'updated' ELSE 'unchanged' END AS action
FROM ranked n LEFT JOIN kept o USING (team_id) WHERE n.age = 1
"""
