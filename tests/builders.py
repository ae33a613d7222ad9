"""Builders for small test tables and raw input files. All names and numbers are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pitchtrace.sources.schemas import TABLES

HOME = 1
AWAY = 2
KICK_OFF = datetime(2025, 7, 12, 16, 30)


def write_tables(
    folder: Path, on_top_of: Path | None = None, **tables: Iterable[dict]
) -> str:
    """Write all tables as Parquet, appending the given rows to any read from ``on_top_of``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES.keys() - {"matches"}:
        schema = to_arrow_schema(TABLES[name], timestamp_utc=False)
        base_rows = (
            pq.read_table(on_top_of / f"{name}.parquet").to_pylist()
            if on_top_of
            else []
        )
        table = pa.Table.from_pylist([*base_rows, *tables.get(name, ())], schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_tables(folder: str, *names: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in names
    }


def detection_row(frame: int, who: int | None, x: float, y: float, **others) -> dict:
    position = {
        "trackable_object": who,
        "track_id": who or 0,
        "x": float(x),
        "y": float(y),
    }
    return {"match_id": "1", "frame": frame, **position, **others}


def frame_row(frame: int, **others) -> dict:
    return {
        "match_id": "1",
        "frame": frame,
        "period": 1,
        "timestamp": format_clock(frame),
        **others,
    }


def format_clock(frames: int) -> str:
    return (datetime(2000, 1, 2) + timedelta(seconds=frames / 10)).strftime(
        "%H:%M:%S.%f"
    )[:11]


def player_row(who: int | None, team_id: int | None, **others) -> dict:
    defaults = {
        "id": who,
        "trackable_object": who,
        "team_id": team_id,
        "start_time": "00:00:00",
    }
    return {"match_id": "1", "last_name": f"Player {who}", **defaults, **others}


def match_row(match_id: str = "1", **others) -> dict:
    return {
        "match_id": match_id,
        "id": int(match_id),
        "date_time": KICK_OFF,
        "home_team_id": HOME,
        "away_team_id": AWAY,
        "home_team_side": ["left_to_right", "right_to_left"],
        **others,
    }


def tracking_line(
    frame: int, places: Sequence[tuple] = ((0, 0), (3, 4)), **others
) -> str:
    """Build a valid JSON line with one object per position; ``others`` overrides its fields."""
    data = [
        {"track_id": object_id, "trackable_object": object_id, "x": x, "y": y}
        for object_id, (x, y) in enumerate(places, start=1)
    ]
    record = {
        "frame": frame,
        "timestamp": "00:00:01.50",
        "period": 1,
        "possession": {"group": "home team", "trackable_object": None},
        "image_corners_projection": [],
        "data": data,
    }
    return json.dumps(record | others)


def metadata_document(match: int | None, **others) -> str:
    """Build a valid JSON metadata document; ``others`` overrides its fields."""
    document = {
        "id": match,
        "date_time": "2025-07-12T16:30:00Z",
        "stadium": {"id": 5, "name": "Stade Zoë", "city": "Ås", "capacity": 900},
        "home_team": {"id": HOME, "name": "Reds", "acronym": "RED"},
        "away_team": {"id": AWAY, "name": "Blues", "acronym": "BLU"},
        "home_team_coach": {"id": 7, "first_name": "A", "last_name": "Coach"},
        "away_team_coach": {"id": 8, "first_name": "B", "last_name": "Coach"},
        "competition_edition": {
            "id": 3,
            "competition": {"id": 4, "area": "X", "name": "Cup"},
        },
        "players": [
            {
                "id": 1,
                "team_id": HOME,
                "trackable_object": 1,
                "player_role": {"name": "Forward"},
            },
            {"id": 2, "team_id": AWAY, "trackable_object": 2, "number": 9},
        ],
    }
    return json.dumps(document | others, indent=1, ensure_ascii=False)


def build_inbox_tables(
    manifest_match_ids: Iterable[str],
    feeds: Mapping[str, Sequence[str]],
    documents: Mapping[str, str],
) -> dict[str, list[dict]]:
    """Build the three inbox tables from each match's tracking lines and metadata document."""
    return {
        "match_manifest": [
            {
                "match_id": m,
                "metadata_file": f"{m}_metadata.json",
                "tracking_file": _tracking_file_name(m),
            }
            for m in manifest_match_ids
        ],
        "tracking_lines": [
            {"file_name": _tracking_file_name(match), "line_no": line_no, "line": line}
            for match, lines in feeds.items()
            for line_no, line in enumerate(lines, start=1)
        ],
        "metadata_files": [
            {
                "file_name": f"{match}_metadata.json",
                "modified_at": KICK_OFF + timedelta(days=index // 2),
                "content": content,
            }
            for index, (match, content) in enumerate(documents.items())
        ],
    }


def write_raw_files(
    folder: Path, feeds: Mapping[str, Sequence[str]], documents: Mapping[str, str]
) -> tuple[str, str]:
    """Write raw input files and return the tracking and metadata folder paths."""
    tracking_dir = folder / "tracking"
    metadata_dir = folder / "metadata"
    for directory in (tracking_dir, metadata_dir):
        directory.mkdir(parents=True)
    for match, lines in feeds.items():
        (tracking_dir / _tracking_file_name(match)).write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    for match, content in documents.items():
        (metadata_dir / f"{match}_metadata.json").write_text(content, "utf-8")
    return str(tracking_dir), str(metadata_dir)


def _tracking_file_name(match: str) -> str:
    return f"{match}_tracking.txt"
