-- Spark SQL: the sum of pair distances in every fixed window of each match, ranked.
-- A frame's objects are packed into a list that pair_summary reduces, so no pair becomes a row.
-- The view crowded_frames names the frames that are too large for one list; it is mostly empty.
WITH points AS (
    SELECT match_id, frame, trackable_object AS label, x, y, xxhash64(match_id, frame) AS digest
    FROM trackable_object
    WHERE trackable_object IS NOT NULL
),
-- A crowded frame has its copies folded and is cut into tiles; every two tiles make a list.
folded AS (
    SELECT match_id, frame, label, x, y, count(*) AS copies
    FROM points SEMI JOIN crowded_frames USING (digest)
    GROUP BY ALL
),
tile_counts AS (
    SELECT match_id, frame, ceil(count(*) / :tile_points) AS tiles FROM folded GROUP BY ALL
),
tiled AS (
    SELECT *, pmod(xxhash64(label, x, y), tiles) AS own, explode(sequence(0, tiles - 1)) AS other
    FROM folded JOIN tile_counts USING (match_id, frame)
),
lists AS (
    SELECT match_id, frame, collect_list(struct(label, x, y, 1L AS copies, 0 AS side)) AS members
    FROM points ANTI JOIN crowded_frames USING (digest)
    GROUP BY ALL
    UNION ALL
    SELECT match_id, frame, collect_list(struct(label, x, y, copies, side))
    FROM (
        SELECT *, int(sign(own - other)) AS side, array_sort(array(own, other)) AS tile_pair
        FROM tiled
        DISTRIBUTE BY match_id, frame, tile_pair
    )
    GROUP BY match_id, frame, tile_pair
),
windows AS (
    SELECT
        match_id,
        floor(frame / :window_frames) AS window_id,
        sum(summary.pairs) AS pairs,
        sum(summary.total_distance) AS total_distance,
        min(frame) AS initial_frame,
        max(frame) AS final_frame
    FROM (
        SELECT match_id, frame, pair_summary(members) AS summary
        FROM lists
        WHERE array_min(members.label) < array_max(members.label)
    )
    GROUP BY match_id, window_id
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY match_id ORDER BY round(total_distance, 3) DESC, window_id
    ) AS spread_rank
FROM windows
