"""DuckDB SQL for the frames scored by the possession model."""

from pitchtrace.tracking.terms_sql import STATES

FRAMES_TO_INFER = f"""
WITH {STATES}
SELECT match_id, frame, possession_group
FROM (
    SELECT match_id, frame FROM trackable_object GROUP BY ALL
    HAVING count(z) BETWEEN 1 AND count(*) - 1
) LEFT JOIN states USING (match_id, frame)
WHERE period IS DISTINCT FROM 1
"""
