"""Expected results of the window ranking and undeclared field jobs, as DuckDB reference queries."""

from pitchtrace.sources.inbox_sql import CHECKED_DOCUMENTS
from pitchtrace.sources.schemas import STORE_TABLES
from pitchtrace.tracking.terms_sql import PAIRS

WINDOW_SPREAD_SQL = f"""
WITH {PAIRS}
SELECT match_id, window_id, count(*) AS pairs, fsum(distance) AS total_distance,
       min(frame) AS initial_frame, max(frame) AS final_frame,
       row_number() OVER (
           PARTITION BY match_id ORDER BY round(total_distance, 3) DESC, window_id
       )::INT AS spread_rank
FROM pairs GROUP BY match_id, window_id
"""

_DECLARED = [
    f"{table}.{name}"
    for table in ("matches", "players")
    for name in STORE_TABLES[table].names
    if name != "match_id"
]

QUERY_UNDECLARED_FIELDS = f"""
WITH RECURSIVE {CHECKED_DOCUMENTS},
sound AS (
    SELECT match_id, TRY_CAST(content AS JSON) AS doc
    FROM match_manifest JOIN checked_documents ON file_name = metadata_file WHERE reason IS NULL
),
records AS (
    SELECT 'matches' AS table_name, match_id, 0 AS entry, doc FROM sound
    UNION ALL
    SELECT 'players', match_id, e.key::INT + 1, e.value
    FROM sound, json_each(doc, '$.players') e WHERE e.type = 'OBJECT'
),
fields AS (
    SELECT table_name, match_id, entry, e.key AS column_name, e.value, e.type
    FROM records, json_each(doc) e
    UNION ALL
    SELECT table_name, match_id, entry, column_name || '_' || e.key, e.value, e.type
    FROM fields f, json_each(f.value) e WHERE f.type = 'OBJECT'
),
leaves AS (
    SELECT *, bool_and(type IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
        OVER (PARTITION BY table_name, column_name) AS numbers
    FROM fields WHERE type NOT IN ('OBJECT', 'NULL')
)
SELECT table_name, match_id, entry, column_name,
       CASE WHEN numbers THEN value::DOUBLE END AS number_value,
       CASE WHEN NOT numbers THEN value ->> '$' END AS text_value
FROM leaves WHERE type <> 'ARRAY' AND table_name || '.' || column_name NOT IN {_DECLARED}
"""
