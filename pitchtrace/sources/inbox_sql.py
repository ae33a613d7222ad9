"""Checked lines and documents as DuckDB table expressions, for the ``*_sql`` modules."""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql.types import ArrayType, DataType, StructType

from pitchtrace.sources.schemas import MATCH_DOCUMENT, TRACKING_LINE

# The JSON types, as DuckDB names them, that each declared type accepts.
_ACCEPTED_JSON_TYPES = {
    "struct": ["OBJECT"],
    "array": ["ARRAY"],
    "string": ["VARCHAR"],
    "integer": ["BIGINT", "UBIGINT"],
    "long": ["BIGINT", "UBIGINT"],
    "double": ["BIGINT", "UBIGINT", "DOUBLE"],
}


def _to_json_structure(kind: DataType) -> object:
    if isinstance(kind, StructType):
        return {field.name: _to_json_structure(field.dataType) for field in kind}
    return (
        [_to_json_structure(kind.elementType)]
        if isinstance(kind, ArrayType)
        else kind.simpleString()
    )


def _generate_type_checks(kind: DataType, path: str) -> Iterator[str]:
    found = (
        f"json_type(doc, '{path}')" if "*" in path else f"[json_type(doc, '{path}')]"
    )
    yield f"list_has_all({[*_ACCEPTED_JSON_TYPES[kind.typeName()], 'NULL']}, {found})"
    if isinstance(kind, StructType):
        for field in kind:
            yield from _generate_type_checks(field.dataType, f"{path}.{field.name}")
    elif isinstance(kind, ArrayType):
        yield from _generate_type_checks(kind.elementType, f"{path}[*]")


def _parse_json_sql(table: str, text: str, schema: StructType) -> str:
    """``table`` with ``r``: the parsed ``text``, or null unless it is one well-typed object."""
    checks = " AND ".join(_generate_type_checks(schema, "$"))
    return f"""(
        SELECT * EXCLUDE (doc), CASE WHEN json_type(doc) = 'OBJECT' AND {checks}
            THEN from_json(doc, '{json.dumps(_to_json_structure(schema))}') END AS r
        FROM (SELECT *, CASE WHEN json_valid({text}) THEN {text} END AS doc FROM {table})
    )"""


CHECKED_LINES = f"""checked_lines AS (
    SELECT *, CASE
        WHEN r IS NULL THEN 'unreadable'
        WHEN r.frame IS NULL OR r.possession IS NULL OR r.image_corners_projection IS NULL
          OR r.data IS NULL
          OR len([1 FOR d IN r.data IF d.track_id IS NULL OR d.x IS NULL OR d.y IS NULL]) > 0
            THEN 'missing_field'
        WHEN len(r.image_corners_projection) BETWEEN 1 AND 7 THEN 'short_corners' END AS reason
    FROM {_parse_json_sql("tracking_lines", "line", TRACKING_LINE)}
)"""

DELIVERED_LINES = f"""{CHECKED_LINES},
listed_lines AS (
    SELECT match_id, l.* FROM match_manifest JOIN checked_lines l ON file_name = tracking_file
),
new_frames AS (
    SELECT r.frame, match_id, r.timestamp, r.period, r.possession['group'] AS possession_group,
           r.possession.trackable_object AS possession_trackable_object,
           k[1] AS a, k[2] AS b, k[3] AS c, k[4] AS d, k[5] AS e, k[6] AS f, k[7] AS g, k[8] AS h,
           line_no
    FROM (SELECT *, r.image_corners_projection AS k FROM listed_lines WHERE reason IS NULL)
),
new_objects AS (
    SELECT r.frame, match_id, unnest(r.data, recursive := true), line_no
    FROM listed_lines WHERE reason IS NULL
)"""

CHECKED_DOCUMENTS = f"""checked_documents AS (
    SELECT *, CASE
        WHEN r IS NULL THEN 'unreadable'
        WHEN r.id IS NULL OR r.players IS NULL THEN 'missing_field' END AS reason
    FROM {_parse_json_sql("metadata_files", "content", MATCH_DOCUMENT)}
)"""

DELIVERED_DOCUMENTS = rf"""{CHECKED_DOCUMENTS},
sheets AS (
    SELECT match_id, r,
           CASE WHEN regexp_full_match(r.date_time, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN try_strptime(r.date_time, '%Y-%m-%dT%H:%M:%SZ') END AS kick_off
    FROM match_manifest JOIN checked_documents ON file_name = metadata_file
    WHERE reason IS NULL
)"""
