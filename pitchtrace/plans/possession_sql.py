"""DuckDB SQL reference queries for the possession jobs."""

from pitchtrace.tracking.terms_sql import BALLS, HOME_DIRECTION, SQUADS, STATES

POSSESSION_SHARE = f"""
WITH {STATES}
SELECT match_id, period, home_team_name, away_team_name,
       count(*) FILTER (possession_group = 'home team') AS home_frames,
       count(*) FILTER (possession_group = 'away team') AS away_frames,
       count(*) - home_frames - away_frames AS other_frames,
       home_frames / nullif(home_frames + away_frames, 0) AS home_share
FROM states LEFT JOIN match_info USING (match_id)
WHERE period IS NOT NULL GROUP BY match_id, period, home_team_name, away_team_name
"""

POSSESSION_SPELLS = f"""
WITH {STATES},
spells AS (
    SELECT match_id, min(frame) AS first_frame, max(frame) AS last_frame, period, possession_group,
           count(DISTINCT carrier) AS carriers
    FROM (
        SELECT *, frame - row_number() OVER (
            PARTITION BY match_id, period, possession_group ORDER BY frame) AS run
        FROM states WHERE period IS NOT NULL AND possession_group IS NOT NULL
    )
    GROUP BY match_id, period, possession_group, run
)
SELECT *, EXISTS (
    FROM spells n
    WHERE n.match_id = s.match_id AND n.period = s.period AND n.first_frame = s.last_frame + 1
) AS turnover
FROM spells s
"""

_TRANSFERS = f"""{STATES}, {SQUADS},
changes AS (
    SELECT match_id, lag(carrier) OVER play AS from_object, carrier AS to_object,
           frame - lag(frame) OVER play AS travel
    FROM states WHERE carrier IS NOT NULL WINDOW play AS (PARTITION BY match_id ORDER BY frame)
    QUALIFY from_object <> to_object AND travel <= 50
),
transfers AS (
    SELECT c.*, a.team_id AS from_team, b.team_id AS to_team
    FROM changes c
    LEFT JOIN squads a ON a.match_id = c.match_id AND a.trackable_object = from_object
    LEFT JOIN squads b ON b.match_id = c.match_id AND b.trackable_object = to_object
)"""

PASS_NETWORK = f"""
WITH {_TRANSFERS}
SELECT match_id, from_object, to_object,
       CASE WHEN from_team = to_team THEN 'pass' WHEN from_team <> to_team THEN 'turnover'
            ELSE 'unknown' END AS kind,
       count(*) AS transfers, avg(travel) / 10 AS mean_seconds
FROM transfers GROUP BY ALL
"""

# Power iteration; after 200 iterations the error is on the order of 0.85 ** 200.
PASS_NETWORK_RANK = f"""
WITH RECURSIVE {_TRANSFERS},
passes AS (
    SELECT from_team AS team_id, from_object, to_object FROM transfers WHERE from_team = to_team
),
nodes AS (
    SELECT team_id, who, sum(made)::BIGINT AS passes_made, sum(1 - made)::BIGINT AS passes_received,
           count(*) OVER (PARTITION BY team_id) AS n
    FROM (
        SELECT team_id, from_object AS who, 1 AS made FROM passes
        UNION ALL SELECT team_id, to_object, 0 FROM passes
    )
    GROUP BY team_id, who
),
moves AS (
    SELECT a.team_id, a.who, b.who AS target, 0.15 / a.n
               + 0.85 * if(a.passes_made = 0, 1 / a.n, count(to_object) / a.passes_made) AS chance
    FROM nodes a JOIN nodes b USING (team_id)
    LEFT JOIN passes p ON p.team_id = a.team_id AND from_object = a.who AND to_object = b.who
    GROUP BY a.team_id, a.who, b.who, a.n, a.passes_made
),
scores AS (
    SELECT 0 AS pass, team_id, who, 1 / n AS score FROM nodes
    UNION ALL
    SELECT pass + 1, team_id, target, sum(score * chance)
    FROM scores JOIN moves USING (team_id, who) WHERE pass < 200 GROUP BY ALL
)
SELECT team_id, who AS trackable_object, passes_made, passes_received, score
FROM nodes JOIN scores USING (team_id, who) WHERE pass = 200
"""

BALL_FLIGHTS = f"""
WITH {BALLS}
SELECT match_id, min(frame) AS first_frame, max(frame) AS last_frame,
       first(frame ORDER BY z DESC, frame) AS peak_frame, max(z) AS peak_height,
       list_distance(arg_min([x, y], frame), arg_max([x, y], frame)) AS ground_distance
FROM (
    SELECT *, frame - row_number() OVER (PARTITION BY match_id ORDER BY frame) AS run
    FROM balls WHERE z > 1
)
GROUP BY match_id, run HAVING count(*) >= 3
"""

# Value iteration starts from zero, so it converges to the least fixed point.
ZONE_PROGRESS_VALUE = f"""
WITH RECURSIVE {BALLS}, {STATES},
kept AS (
    SELECT match_id, frame, possession_group, x * direction AS depth,
           floor(x * direction / 10)::BIGINT AS zone_x, floor(y * direction / 10)::BIGINT AS zone_y
    FROM (
        SELECT *, {HOME_DIRECTION} * CASE possession_group
            WHEN 'home team' THEN 1 WHEN 'away team' THEN -1 END AS direction
        FROM balls JOIN states USING (match_id, frame) JOIN match_info USING (match_id)
    )
    WHERE direction IS NOT NULL
),
moves AS MATERIALIZED (
    SELECT a.zone_x, a.zone_y, b.zone_x AS next_x, b.zone_y AS next_y, count(*) AS times,
           CASE WHEN a.possession_group <> b.possession_group THEN 0
                WHEN b.depth >= 30 THEN 1 END AS worth
    FROM kept a JOIN kept b ON a.match_id = b.match_id AND a.frame + 10 = b.frame GROUP BY ALL
),
zones AS (
    SELECT 0 AS pass, zone_x, zone_y, sum(times)::BIGINT AS transitions, 0::DOUBLE AS value
    FROM moves GROUP BY zone_x, zone_y
    UNION ALL
    SELECT z.pass + 1, z.zone_x, z.zone_y, z.transitions,
           sum(times * coalesce(worth, n.value, 0)) / z.transitions
    FROM zones z JOIN moves m ON m.zone_x = z.zone_x AND m.zone_y = z.zone_y
    LEFT JOIN zones n ON n.zone_x = next_x AND n.zone_y = next_y
    WHERE z.pass < 500 GROUP BY z.pass, z.zone_x, z.zone_y, z.transitions
)
SELECT zone_x, zone_y, transitions, value FROM zones WHERE pass = 500
"""
