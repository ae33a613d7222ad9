"""DuckDB SQL for the heatmaps used in player similarity search."""

from pitchtrace.tracking.terms_sql import ATTACKING_POSITIONS

PITCH_PROFILES = f"""
WITH {ATTACKING_POSITIONS}
SELECT trackable_object, floor(x / 10)::INT || ':' || floor(y / 10)::INT AS cell,
       count(*) AS frames
FROM attacking_positions GROUP BY ALL
"""
