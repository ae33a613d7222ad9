"""DuckDB SQL reference queries for the data quality checks on incoming files."""

from pitchtrace.sources.inbox_sql import CHECKED_DOCUMENTS, CHECKED_LINES

MANIFEST_FILE_CHECK = """
WITH listed AS (
    SELECT 'tracking' AS kind, tracking_file AS file_name, min(match_id) AS match_id
    FROM match_manifest GROUP BY ALL
    UNION ALL
    SELECT 'metadata', metadata_file, min(match_id) FROM match_manifest GROUP BY ALL
),
delivered AS (
    SELECT 'tracking' AS kind, file_name, sum(strlen(line) + 1)::BIGINT AS size_bytes
    FROM tracking_lines GROUP BY ALL
    UNION ALL
    SELECT 'metadata', file_name, strlen(content) FROM metadata_files
)
SELECT kind, file_name, match_id,
       CASE WHEN match_id IS NULL THEN 'unlisted' WHEN size_bytes IS NULL THEN 'missing'
            ELSE 'ready' END AS status,
       size_bytes
FROM listed FULL JOIN delivered USING (kind, file_name)
"""

QUARANTINE_TRACKING_LINES = f"""
WITH {CHECKED_LINES}
SELECT file_name, line_no, line, reason FROM checked_lines WHERE reason IS NOT NULL
"""

VALIDATE_METADATA_FILES = f"""
WITH {CHECKED_DOCUMENTS},
listed AS (FROM match_manifest LEFT JOIN checked_documents ON file_name = metadata_file),
sound AS (FROM listed WHERE file_name IS NOT NULL AND reason IS NULL),
entries AS (SELECT match_id, r.home_team.id AS home, r.away_team.id AS away,
                   unnest(r.players) AS p FROM sound)
SELECT match_id, 'missing_file' AS finding FROM listed WHERE file_name IS NULL
UNION SELECT match_id, reason FROM listed WHERE reason IS NOT NULL
UNION SELECT match_id, 'id_mismatch' FROM sound WHERE r.id::VARCHAR <> match_id
UNION SELECT match_id, 'null_section' FROM sound
      WHERE r.stadium IS NULL OR r.home_team IS NULL OR r.away_team IS NULL
         OR r.home_team_coach IS NULL OR r.away_team_coach IS NULL
         OR r.competition_edition.competition IS NULL
UNION SELECT match_id, 'empty_lineup' FROM sound WHERE len(r.players) = 0
UNION SELECT match_id, 'repeated_player' FROM entries
      GROUP BY match_id HAVING count(p.id) > count(DISTINCT p.id)
UNION SELECT match_id, 'foreign_player' FROM entries
      WHERE p.team_id IS NOT NULL
        AND p.team_id IS DISTINCT FROM home AND p.team_id IS DISTINCT FROM away
"""

METADATA_FIELD_CENSUS = """
WITH RECURSIVE objects AS (
    FROM (SELECT file_name, TRY_CAST(content AS JSON) AS doc FROM metadata_files)
    WHERE json_type(doc) = 'OBJECT'
),
records AS (
    SELECT file_name, 'matches' AS table_name, '' AS record, doc FROM objects
    UNION ALL
    SELECT file_name, 'players', e.key, e.value FROM objects, json_each(doc, '$.players') e
    WHERE json_type(doc, '$.players') = 'ARRAY' AND e.type = 'OBJECT'
),
fields AS (
    SELECT file_name, table_name, record, e.key AS column_name, e.value, e.type
    FROM records, json_each(doc) e WHERE table_name = 'players' OR e.key <> 'players'
    UNION ALL
    SELECT file_name, table_name, record, column_name || '_' || e.key, e.value, e.type
    FROM fields f, json_each(f.value) e WHERE f.type = 'OBJECT'
)
SELECT table_name, column_name,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT (file_name, record)) AS records, count(DISTINCT file_name) AS files
FROM fields WHERE type <> 'OBJECT' GROUP BY ALL
"""
