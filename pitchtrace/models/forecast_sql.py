"""DuckDB SQL for the forecasts' starting positions and ground truth."""

from pitchtrace.tracking.terms_sql import POSITIONS, STATES

FORECAST_CASES = f"""
WITH {POSITIONS}, {STATES}
SELECT match_id, trackable_object, frame, later.x AS actual_x, later.y AS actual_y,
       now.x, now.y
FROM positions now JOIN states USING (match_id, frame)
SEMI JOIN (SELECT * REPLACE (frame + 10 AS frame) FROM positions)
    USING (match_id, trackable_object, frame)
LEFT JOIN (SELECT * REPLACE (frame - 10 AS frame) FROM positions) later
    USING (match_id, trackable_object, frame)
WHERE period = 2
"""
