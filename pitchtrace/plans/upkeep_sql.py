"""Expected results of the table maintenance jobs, as DuckDB reference queries."""

from pitchtrace.sources.schemas import STORE_TABLES, TABLES

TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
    count(*) AS row_count, {len(TABLES[table])} AS column_count,
    count(*) - count(t."{column}") AS null_count FROM {table} t"""
    for table in ("match_info" if name == "matches" else name for name in STORE_TABLES)
    for position, column in enumerate(TABLES[table].names, start=1)
)

MATCH_PREVIEW = """
SELECT match_id, row_number() OVER (
           PARTITION BY match_id ORDER BY frame, track_id, t.trackable_object, x, y, z
       )::INT AS row_no,
       frame, track_id, t.trackable_object, x, y, z
FROM trackable_object t QUALIFY row_no <= 30
"""

COMPACT_POSITION_STORE = """
SELECT match_id, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       count(DISTINCT frame) AS frames, count(z) AS ball_rows,
       sum(abs(x) + abs(y)) AS position_sum
FROM (SELECT *, count(*) AS copies FROM trackable_object GROUP BY ALL) GROUP BY ALL
"""
