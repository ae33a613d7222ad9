"""Expected strict load report, as a DuckDB reference query."""

from pitchtrace.sources.inbox_sql import DELIVERED_DOCUMENTS, DELIVERED_LINES

RESUME_STRICT_LOAD = f"""
WITH {DELIVERED_LINES}, {DELIVERED_DOCUMENTS},
feeds AS (
    SELECT match_id, count(*) AS frames, sum(len(r.data)) AS objects,
           min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line
    FROM listed_lines GROUP BY ALL
),
verdicts AS (
    SELECT *, frames > 0 AND first_bad_line IS NULL AND r.id::VARCHAR = match_id AS accepted
    FROM match_manifest LEFT JOIN feeds USING (match_id) LEFT JOIN sheets USING (match_id)
)
SELECT match_id, if(accepted, 'loaded', 'rejected') AS status,
       if(accepted, frames, 0) AS frame_rows, if(accepted, objects, 0)::BIGINT AS object_rows,
       if(accepted, list_count(r.players), 0) AS player_rows, first_bad_line
FROM verdicts
"""
