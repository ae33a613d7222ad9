"""DuckDB SQL reference queries for the ingestion jobs."""

from pitchtrace.sources.inbox_sql import DELIVERED_DOCUMENTS, DELIVERED_LINES


def _sections_sql(*field_paths: str) -> str:
    return f"""
WITH {DELIVERED_DOCUMENTS}
SELECT section.* FROM (SELECT unnest([{", ".join(field_paths)}]) AS section FROM sheets)
WHERE section IS NOT NULL
"""


INGEST_TRACKABLE_OBJECT = (
    f"WITH {DELIVERED_LINES} SELECT * EXCLUDE (line_no) FROM new_objects"
)
INGEST_TIMEFRAME = f"WITH {DELIVERED_LINES} SELECT * EXCLUDE (line_no) FROM new_frames"
INGEST_STADIUMS = _sections_sql("r.stadium")
INGEST_TEAMS = _sections_sql("r.home_team", "r.away_team")
INGEST_COACHES = _sections_sql("r.home_team_coach", "r.away_team_coach")
INGEST_COMPETITION = _sections_sql("r.competition_edition.competition")

INGEST_MATCHES = f"""
WITH {DELIVERED_DOCUMENTS}
SELECT match_id, r.id, kick_off AS date_time, r.home_team_score, r.away_team_score,
       r.pitch_length, r.pitch_width, r.home_team_side,
       r.stadium.id AS stadium_id, r.stadium.name AS stadium_name,
       r.stadium.city AS stadium_city, r.stadium.capacity AS stadium_capacity,
       r.home_team.id AS home_team_id, r.home_team.name AS home_team_name,
       r.home_team.acronym AS home_team_acronym,
       r.away_team.id AS away_team_id, r.away_team.name AS away_team_name,
       r.away_team.acronym AS away_team_acronym,
       r.home_team_coach.id AS home_team_coach_id,
       r.home_team_coach.first_name AS home_team_coach_first_name,
       r.home_team_coach.last_name AS home_team_coach_last_name,
       r.away_team_coach.id AS away_team_coach_id,
       r.away_team_coach.first_name AS away_team_coach_first_name,
       r.away_team_coach.last_name AS away_team_coach_last_name,
       r.competition_edition.id AS competition_edition_id,
       r.competition_edition.name AS competition_edition_name,
       r.competition_edition.competition.id AS competition_edition_competition_id,
       r.competition_edition.competition.area AS competition_edition_competition_area,
       r.competition_edition.competition.name AS competition_edition_competition_name,
       r.ball.trackable_object AS ball_trackable_object, r.referees
FROM sheets
"""

INGEST_PLAYERS = f"""
WITH {DELIVERED_DOCUMENTS}
SELECT match_id, p.id, p.team_id, p.trackable_object, p.first_name, p.last_name, p.number,
       p.start_time, p.end_time,
       p.player_role.id AS player_role_id, p.player_role.name AS player_role_name
FROM (SELECT r.id::VARCHAR AS match_id, unnest(r.players) AS p FROM sheets)
WHERE p IS NOT NULL
"""

LOAD_MATCH_FILES = f"""
WITH {DELIVERED_LINES}, {DELIVERED_DOCUMENTS}
SELECT table_name, coalesce(row_count, 0)::BIGINT AS row_count, column_count
FROM (
    SELECT unnest(['trackable_object', 'timeframe']) AS table_name,
           unnest([sum(len(r.data)), count(*)]) AS row_count,
           unnest([7, 14]) AS column_count
    FROM listed_lines WHERE reason IS NULL
    UNION ALL
    SELECT unnest(['matches', 'stadiums', 'teams', 'coaches', 'competition', 'players']),
           unnest([count(*), count(r.stadium), count(r.home_team) + count(r.away_team),
                   count(r.home_team_coach) + count(r.away_team_coach),
                   count(r.competition_edition.competition), sum(list_count(r.players))]),
           unnest([31, 4, 3, 3, 3, 11])
    FROM sheets
)
"""
