"""DuckDB reference query for the raw feed match report."""

from pitchtrace.sources.inbox_sql import DELIVERED_LINES
from pitchtrace.tracking.terms_sql import build_pairs_cte, build_paths_cte

RAW_FEED_MATCH_REPORT = f"""
WITH {DELIVERED_LINES},
known AS (FROM new_objects WHERE trackable_object IS NOT NULL),
{build_paths_cte("known")}, {build_pairs_cte("known")},
near_peaks AS (
    SELECT match_id, trackable_object AS peak_object, frame AS peak_frame,
           max(window_distance) OVER (PARTITION BY match_id) AS peak_distance
    FROM paths WHERE distance IS NOT NULL QUALIFY window_distance >= peak_distance - 1e-6
),
peaks AS (
    FROM near_peaks
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY peak_object, peak_frame) = 1
),
spreads AS (
    SELECT match_id, min(window_id) AS spread_window, max(total) AS spread_distance
    FROM (
        SELECT match_id, window_id, fsum(distance) AS total FROM pairs GROUP BY match_id, window_id
        QUALIFY total >= max(total) OVER (PARTITION BY match_id) - 1e-3
    )
    GROUP BY ALL
)
FROM (SELECT DISTINCT match_id FROM new_frames)
LEFT JOIN peaks USING (match_id) LEFT JOIN spreads USING (match_id)
"""
