"""Shared CTEs and expressions for the DuckDB reference queries.

Each ``*_sql`` module is a plain SQL reference implementation of the corresponding jobs and is not
designed to scale. The tests compare their results. No job runs this SQL.
"""

from __future__ import annotations

POSITIONS = """positions AS (
    SELECT match_id, trackable_object, frame, x, y
    FROM trackable_object t
    WHERE z IS NULL AND t.trackable_object IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id, t.trackable_object, frame ORDER BY track_id, x, y) = 1
)"""

STEPS = f"""{POSITIONS}, steps AS (
    SELECT b.match_id, b.trackable_object, b.frame,
           sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance, distance * 36 AS kmh
    FROM positions a JOIN positions b
      ON a.match_id = b.match_id AND a.trackable_object = b.trackable_object
     AND a.frame + 1 = b.frame
    WHERE kmh <= 40
)"""

STEP_WINDOWS = f"""{STEPS}, step_windows AS (
    SELECT match_id, trackable_object, frame, sum(distance) OVER (
        PARTITION BY match_id, trackable_object ORDER BY frame
        RANGE BETWEEN CURRENT ROW AND 3000 FOLLOWING) AS total
    FROM steps
)"""

BALLS = """balls AS (
    SELECT match_id, frame, x, y, z FROM trackable_object WHERE z IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, frame ORDER BY track_id, x, y, z) = 1
)"""

STATES = """states AS (
    SELECT match_id, frame, min(period) AS period, min(possession_group) AS possession_group,
           min(possession_trackable_object) AS carrier
    FROM timeframe GROUP BY ALL
)"""

SQUADS = """squads AS (
    SELECT match_id, trackable_object, min(team_id) AS team_id
    FROM players WHERE team_id IS NOT NULL GROUP BY ALL
)"""

TEAM_POSITIONS = f"""{POSITIONS}, {SQUADS}, team_positions AS (
    FROM positions JOIN squads USING (match_id, trackable_object)
)"""

POSSESSION_TEAMS = f"""{STATES}, holders AS (
    SELECT match_id, frame, CASE possession_group
        WHEN 'home team' THEN home_team_id WHEN 'away team' THEN away_team_id END AS holder
    FROM states JOIN match_info USING (match_id)
)"""

PHASE = "CASE WHEN holder IS NULL THEN 'unknown' WHEN holder = team_id THEN 'in' ELSE 'out' END"

HOME_DIRECTION = """CASE WHEN period IN (1, 2) THEN CASE home_team_side[period]
    WHEN 'left_to_right' THEN 1 WHEN 'right_to_left' THEN -1 END END"""

ATTACKING_POSITIONS = f"""{TEAM_POSITIONS}, {STATES}, attacking_positions AS (
    SELECT match_id, frame, trackable_object, team_id, x * direction AS x, y * direction AS y
    FROM (
        SELECT *, {HOME_DIRECTION}
            * CASE team_id WHEN home_team_id THEN 1 WHEN away_team_id THEN -1 END AS direction
        FROM team_positions JOIN states USING (match_id, frame) JOIN match_info USING (match_id)
    )
    WHERE direction IS NOT NULL
)"""

VALID_CLOCK = r"regexp_full_match(timestamp, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d\d')"

HALVES = f"""zeros AS (
    SELECT match_id, period,
           frame - 10 * epoch(TRY_CAST(timestamp[:8] AS TIME)) - timestamp[10]::INT AS usual_zero
    FROM timeframe WHERE {VALID_CLOCK} GROUP BY match_id, period, usual_zero
    QUALIFY row_number() OVER (PARTITION BY match_id, period ORDER BY count(*) DESC, usual_zero) = 1
),
halves AS (
    SELECT match_id, period, min(frame) AS start_frame, max(frame) + 1 AS end_frame,
           coalesce(min(usual_zero), min(frame) - IF(period > 1, 27000, 0)) AS zero
    FROM timeframe LEFT JOIN zeros USING (match_id, period) GROUP BY match_id, period
)"""


def shift_clock_sql(seconds: int) -> str:
    """Return SQL that shifts ``timestamp`` by ``seconds``, yielding null for invalid values."""
    return f"""CASE WHEN {VALID_CLOCK} THEN strftime(
        DATE '2000-01-01' + TRY_CAST(timestamp AS TIME) + INTERVAL {seconds} SECONDS,
        '%H:%M:%S.%g')[:11] END"""


def build_pairs_cte(table: str) -> str:
    """Build the ``pairs`` CTE: all same-frame row pairs in ``table`` with different object ids."""
    return f"""pairs AS (
    SELECT match_id, frame, floor(frame / 1200)::BIGINT AS window_id,
           a.trackable_object AS object_a, b.trackable_object AS object_b,
           sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance
    FROM {table} a JOIN {table} b USING (match_id, frame)
    WHERE a.trackable_object < b.trackable_object
)"""


def build_paths_cte(table: str) -> str:
    """Build the ``paths`` CTE: distances and rolling five-minute sums for people in ``table``."""
    return f"""paths AS (
    SELECT *, sum(distance) OVER (
        PARTITION BY match_id, trackable_object ORDER BY frame
        RANGE BETWEEN CURRENT ROW AND 3000 FOLLOWING) AS window_distance
    FROM (
        SELECT *, sqrt((x - lag(x) OVER path) ^ 2 + (y - lag(y) OVER path) ^ 2) AS distance
        FROM {table} t WHERE z IS NULL
        WINDOW path AS (PARTITION BY match_id, t.trackable_object ORDER BY frame, track_id, x, y)
    )
)"""


PAIRS = build_pairs_cte("trackable_object")
PATHS = build_paths_cte("trackable_object")
