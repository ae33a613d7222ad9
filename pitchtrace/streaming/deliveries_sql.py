"""DuckDB SQL for the results of the delivery streaming jobs once all input has arrived."""

from pitchtrace.sources.inbox_sql import (
    CHECKED_DOCUMENTS,
    CHECKED_LINES,
    DELIVERED_LINES,
)
from pitchtrace.tracking.terms_sql import build_pairs_cte

STREAM_TRACKING_INGEST = f"""
WITH {DELIVERED_LINES},
kept AS (
    FROM listed_lines
    QUALIFY reason IS NOT NULL OR row_number() OVER (PARTITION BY match_id, line) = 1
)
SELECT match_id, count(*) - count(reason) AS frame_rows,
       sum(if(reason IS NULL, len(r.data), 0))::BIGINT AS object_rows,
       count(reason) AS bad_lines, max(r.frame) FILTER (reason IS NULL) AS last_frame
FROM kept GROUP BY ALL
"""

STREAM_METADATA_UPSERT = f"""
WITH {CHECKED_DOCUMENTS}
SELECT r.stadium.id AS stadium_id, r.stadium.name, r.stadium.city, r.stadium.capacity, file_name,
       make_timestamp(epoch_us(modified_at)) AS modified_at,
       count(*) OVER (PARTITION BY stadium_id) AS documents
FROM checked_documents WHERE reason IS NULL AND stadium_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stadium_id ORDER BY modified_at DESC, file_name DESC) = 1
"""

STREAM_LATE_FRAMES = f"""
WITH {CHECKED_LINES},
timed AS (
    SELECT file_name,
           max(r.frame) OVER (PARTITION BY file_name ORDER BY line_no) - r.frame AS delay,
           row_number() OVER (PARTITION BY file_name, r.frame ORDER BY line_no) > 1 AS repeated
    FROM checked_lines WHERE reason IS NULL
)
SELECT file_name, count(*) AS sound_lines, count(*) FILTER (repeated) AS repeated_lines,
       count(*) FILTER (NOT repeated AND delay > 0) AS late_lines,
       count(*) FILTER (NOT repeated AND delay > 50) AS very_late_lines, max(delay) AS max_delay
FROM timed GROUP BY ALL
"""

STREAM_WINDOW_SPREAD = f"""
WITH {DELIVERED_LINES},
first_lines AS (SELECT match_id, frame, min(line_no) AS line_no FROM new_frames GROUP BY ALL),
counted AS (FROM new_objects SEMI JOIN first_lines USING (match_id, frame, line_no)),
{build_pairs_cte("counted")}
SELECT match_id, window_id, fsum(distance) AS total_distance,
       min(frame) AS initial_frame, max(frame) AS final_frame,
       row_number() OVER (
           PARTITION BY match_id ORDER BY round(total_distance, 3) DESC, window_id) = 1 AS highest
FROM pairs GROUP BY match_id, window_id
"""
