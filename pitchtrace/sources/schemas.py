"""Schemas for the source JSON and the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pitchtrace.functions.nested import SEPARATOR, iter_leaf_fields

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_STRING = StringType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _flatten_schema(schema: StructType) -> dict[str, DataType]:
    return {
        SEPARATOR.join(path): data_type for path, data_type in iter_leaf_fields(schema)
    }


# The four corners (a, b), (c, d), (e, f) and (g, h) of the camera's view on the pitch.
CORNER_COLUMNS = ("a", "b", "c", "d", "e", "f", "g", "h")

DETECTION = _struct(
    track_id=_BIGINT, trackable_object=_BIGINT, x=_DOUBLE, y=_DOUBLE, z=_DOUBLE
)

TRACKING_LINE = _struct(
    frame=_BIGINT,
    timestamp=_STRING,
    period=_INT,
    possession=_struct(group=_STRING, trackable_object=_BIGINT),
    image_corners_projection=ArrayType(_DOUBLE),
    data=ArrayType(DETECTION),
)

_STADIUM = _struct(id=_BIGINT, name=_STRING, city=_STRING, capacity=_INT)
_TEAM = _struct(id=_BIGINT, name=_STRING, acronym=_STRING)
_COACH = _struct(id=_BIGINT, first_name=_STRING, last_name=_STRING)
_COMPETITION = _struct(id=_BIGINT, area=_STRING, name=_STRING)
_PLAYER = _struct(
    id=_BIGINT,
    team_id=_BIGINT,
    trackable_object=_BIGINT,
    first_name=_STRING,
    last_name=_STRING,
    number=_INT,
    start_time=_STRING,
    end_time=_STRING,
    player_role=_struct(id=_BIGINT, name=_STRING),
)
_MATCH = _struct(
    id=_BIGINT,
    date_time=_STRING,
    home_team_score=_INT,
    away_team_score=_INT,
    pitch_length=_INT,
    pitch_width=_INT,
    home_team_side=ArrayType(_STRING),
    stadium=_STADIUM,
    home_team=_TEAM,
    away_team=_TEAM,
    home_team_coach=_COACH,
    away_team_coach=_COACH,
    competition_edition=_struct(id=_BIGINT, name=_STRING, competition=_COMPETITION),
    ball=_struct(trackable_object=_BIGINT),
    referees=ArrayType(_struct(name=_STRING, trackable_object=_BIGINT)),
)

MATCH_DOCUMENT = StructType([*_MATCH, StructField("players", ArrayType(_PLAYER))])

_MATCHES = _struct(
    match_id=_STRING, **(_flatten_schema(_MATCH) | {"date_time": TimestampType()})
)

STORE_TABLES = {
    "trackable_object": _struct(
        frame=_BIGINT, match_id=_STRING, **_flatten_schema(DETECTION)
    ),
    "timeframe": _struct(
        frame=_BIGINT,
        match_id=_STRING,
        timestamp=_STRING,
        period=_INT,
        possession_group=_STRING,
        possession_trackable_object=_BIGINT,
        **dict.fromkeys(CORNER_COLUMNS, _DOUBLE),
    ),
    "matches": _MATCHES,
    "stadiums": _STADIUM,
    "teams": _TEAM,
    "coaches": _COACH,
    "competition": _COMPETITION,
    "players": _struct(match_id=_STRING, **_flatten_schema(_PLAYER)),
}

# Source files archived as tables, with one row per file or line.
INBOX_TABLES = {
    "match_manifest": _struct(
        match_id=_STRING, metadata_file=_STRING, tracking_file=_STRING
    ),
    "tracking_lines": _struct(file_name=_STRING, line_no=_BIGINT, line=_STRING),
    "metadata_files": _struct(
        file_name=_STRING, modified_at=TimestampType(), content=_STRING
    ),
}

TABLES = {**STORE_TABLES, **INBOX_TABLES, "match_info": _MATCHES}
