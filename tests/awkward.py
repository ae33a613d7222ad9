"""Synthetic edge-case data: duplicates, gaps, nulls, ties and malformed records."""

from __future__ import annotations

import random
from collections.abc import Iterator
from datetime import timedelta

from tests.builders import (
    AWAY,
    HOME,
    KICK_OFF,
    build_inbox_tables,
    format_clock,
    detection_row,
    metadata_document,
    frame_row,
    match_row,
    player_row,
    tracking_line,
)

# Frame ranges that span frame 0, window boundaries and block boundaries.
_FRAMES = [
    frame
    for boundary in (0, 1200, 3000, 6000, 9000, 12_000, 15_000, 24_000)
    for frame in range(boundary - 18, boundary + 18)
]
_TEAMS = {object_id: HOME if object_id <= 7 else AWAY for object_id in range(1, 15)}
_REFEREE, _BALL = 50, 55

# Deliberately malformed lines, mapped to their expected rejection reasons.
MALFORMED_LINES = {
    "": "unreadable",
    "   ": "unreadable",
    "null": "unreadable",
    "camera restarting": "unreadable",
    tracking_line(1)[:-9]: "unreadable",
    tracking_line(1) + " trailing": "unreadable",
    tracking_line(1) + "," + tracking_line(2): "unreadable",
    tracking_line(1) + '],"x":[1': "unreadable",
    tracking_line(1) + '],"closed":true} junk': "unreadable",
    tracking_line(1) + ",{}]} junk": "unreadable",
    '{}],"items":[{},' + tracking_line(1): "unreadable",
    f"[{tracking_line(1)}]": "unreadable",
    tracking_line(1).replace('"', "'"): "unreadable",
    tracking_line("1"): "unreadable",
    tracking_line(1.5): "unreadable",
    tracking_line(1, timestamp=12): "unreadable",
    tracking_line(1, possession={"group": ["home team"]}): "unreadable",
    tracking_line(1, possession=[]): "unreadable",
    tracking_line(1, places=[("1.0", 2)]): "unreadable",
    tracking_line(1, places=[("NaN", 2)]): "unreadable",
    tracking_line(1, data={}): "unreadable",
    tracking_line(None, period="first"): "unreadable",
    "{}": "missing_field",
    tracking_line(None): "missing_field",
    tracking_line(1, possession=None): "missing_field",
    tracking_line(1, data=[None]): "missing_field",
    tracking_line(1, places=[(1, 2), (3, None)]): "missing_field",
    tracking_line(1, data=None, image_corners_projection=[1]): "missing_field",
    tracking_line(1, image_corners_projection=[1]): "short_corners",
    tracking_line(1, image_corners_projection=[1] * 7): "short_corners",
}


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(11)
    detections = [*_generate_detections(rng), *_generate_edge_case_detections()]
    rng.shuffle(detections)
    return {
        "trackable_object": detections,
        "timeframe": list(_generate_frame_rows(rng)),
        "players": _build_lineups(),
        "match_info": [
            match_row("007", competition_edition_id=3, ball_trackable_object=_BALL),
            match_row(
                "8",
                date_time=KICK_OFF + timedelta(days=6, hours=7),
                home_team_name="Old",
            ),
            match_row("9", date_time=None, home_team_side=None, away_team_id=None),
        ],
        "stadiums": [
            {"id": -1, "name": name} for name in (" Park", "Park ", "PARK", "", None)
        ],
        "teams": [
            {"id": -1, "name": "b"},
            {"id": -1, "name": "B"},
            {"id": None, "name": "B"},
        ],
        "coaches": [{"id": -1, "first_name": " ", "last_name": "Solo "}, {"id": -2}],
        "competition": [{"id": -1, "name": "Café"}, {"id": -1, "name": "Café"}],
        **_build_inbox_tables(rng),
    }


def _generate_detections(rng: random.Random) -> Iterator[dict]:
    for object_id in (*_TEAMS, _REFEREE, _BALL):
        x = rng.uniform(-20, 20)
        y = rng.uniform(-12, 12)
        velocity = 0.0
        track_id = object_id * 1000
        for frame in _FRAMES:
            if rng.random() < 0.07:
                velocity = rng.choice([0.0, 0.1, 0.3, 0.5, 0.6, 0.8, 0.9]) * (
                    -1 if x > 0 else 1
                )
            x = x + velocity * (3 if object_id == _BALL else 1)
            track_id = track_id + (rng.random() < 0.05)
            x = x if abs(x) < 30 else -x / 3
            if rng.random() < 0.03 or (object_id % 4 == 0 and frame % 37 < object_id):
                continue
            height = (
                rng.choice([None, 0.0, 1.0, *[1.5, 2.5] * 5])
                if object_id == _BALL
                else None
            )
            label = rng.choice([None, 3, *[object_id] * 60])
            row = detection_row(
                frame, label, round(x, 2), round(y, 2), track_id=track_id, z=height
            )
            faults = [
                {},
                {"x": row["x"] - 0.25},
                {"track_id": track_id - 500, "y": 9.0},
            ]
            for fault in [{}, *(fault for fault in faults if rng.random() < 0.04)]:
                yield row | fault | {"match_id": "007"}


def _generate_edge_case_detections() -> Iterator[dict]:
    # Stationary, collinear, evenly spaced players, two of them at the same position.
    for frame in range(5980, 6020):
        for object_id, x in {1: 0, 2: 5, 3: 10, 8: -5, 9: 5, 10: 15, 20: 20}.items():
            yield detection_row(frame, object_id, x, 2.5, match_id="8")
        yield detection_row(frame, 1, 3, 6.5, match_id="8", track_id=70 + frame % 3)
    # Exact duplicates, one object at many positions in a frame, and an unidentified crowd.
    yield from [detection_row(6000, 2, 5, 2.5, match_id="8")] * 25
    yield from [detection_row(1, 30, 0, 0, match_id="9")] * 40
    yield from (detection_row(6001, 3, x, -x, match_id="8") for x in range(11, 25))
    for n in range(90):
        x = round(n % 30 * (1 + n // 30 * 0.02) * 4, 2)
        yield detection_row(
            6002 + n // 30 * 5, None, x, 40, match_id="8", track_id=100 + n
        )
    yield from (
        detection_row(frame, _BALL, frame, 0, match_id="9", z=-0.01)
        for frame in range(5)
    )
    yield detection_row(10**12, 1, 0, 0, match_id="not listed")


def _generate_frame_rows(rng: random.Random) -> Iterator[dict]:
    group, carrier = "home team", 1
    for match_id, frames in (
        ("007", _FRAMES),
        ("8", range(5970, 6030)),
        ("no detections", [4, 9]),
    ):
        for frame in frames:
            if rng.random() < 0.08:
                group = rng.choice([None, "Home Team", *["home team", "away team"] * 4])
            if rng.random() < 0.25:
                carrier = rng.choice([None, None, None, _REFEREE, *_TEAMS])
            possession = {
                "possession_group": group,
                "possession_trackable_object": carrier,
            }
            corners = rng.choice(
                [[], [0, 2.5, 9, 2.5, 9, 9, 0, 9], [-9, -9, 9, 9, 9, -9, -9, 9]]
            )
            row = frame_row(
                frame, match_id=match_id, period=1 if frame < 9000 else 2, **possession
            )
            row |= dict(zip("abcdefgh", corners, strict=False))
            faults = [
                {
                    "timestamp": rng.choice(
                        [None, "0:12:34.50", "00:12:34", "24:00:00.00"]
                    )
                },
                {"timestamp": rng.choice(["23:58:30.55", format_clock(frame + 10)])},
                {"period": rng.choice([None, 3]), "h": None},
                {"possession_group": "away team", "possession_trackable_object": 9},
            ]
            for _ in range(rng.choice([0, 2, *[1] * 20])):
                yield row | rng.choice([*faults, *[{}] * 30])


def _build_lineups() -> list[dict]:
    overrides = {1: {"player_role_name": "Goalkeeper"}, 5: {"end_time": "00:10:00"}}
    overrides[6] = {"start_time": "00:10:00", "player_role_name": "Substitute"}
    players = [
        player_row(object_id, team_id, **overrides.get(object_id, {}))
        for object_id, team_id in _TEAMS.items()
    ]
    players += [
        player_row(2, AWAY, number=99, last_name="Ångström"),
        player_row(3, None, id=None),
        player_row(20, 77),
        player_row(21, HOME, start_time=None),
        player_row(22, None),
        player_row(None, HOME, id=23),
    ]
    return [
        player | {"match_id": match_id}
        for match_id in ("007", "8", "9")
        for player in players
    ]


def _build_inbox_tables(rng: random.Random) -> dict[str, list[dict]]:
    frames = [1190, 1199, 1200, 1200, 1300, 1249, 1250, 1190, -1, 2400, 1301]
    feed = [
        tracking_line(
            frame, [(rng.randrange(9), 0.5)] * rng.randrange(2) + [(0, 0), (3, 4)]
        )
        for frame in frames
    ]
    feed += [
        tracking_line(
            7, [], image_corners_projection=list(range(9)), note={"any": ["thing"]}
        ),
        f"  {tracking_line(8, [(1e2, -3)], timestamp=None, possession={})}\r",
        *MALFORMED_LINES,
        feed[0],
        "{}",
    ]
    duplicate_players = [
        {"id": 1, "team_id": 77},
        None,
        {"id": 1, "team_id": HOME},
        {"id": None},
    ]
    documents = {
        "007": metadata_document(7),
        "8": metadata_document(
            8,
            players=duplicate_players,
            home_team={"id": HOME},
            date_time="2025-07-18T23:30:00Z",
        ),
        "9": metadata_document(
            9, players=[], stadium=None, home_team_coach=None, date_time="12 July"
        ),
        "10": metadata_document(
            10, extra={"deep": {"er": 1.5, "empty": {}}}, referees=[], stadium={}
        ),
        "11": metadata_document(
            11, date_time="2025-02-30T10:00:00Z", competition_edition={"id": 1}
        ),
        "12": metadata_document(None, extra=True),
        "13": metadata_document(13, home_team={"name": 13}),
        "14": metadata_document(14)[:40],
        "15": "",
        "unlisted": metadata_document(16, extra=None),
    }
    feeds = {
        "007": feed,
        "8": [tracking_line(6000, [])],
        "10": feed[:5],
        "unlisted": feed[8:16],
    }
    tables = build_inbox_tables(
        [*list(documents)[:-1], "17"], feeds | {"11": ["{"]}, documents
    )
    tables["match_manifest"].append(tables["match_manifest"][3] | {"match_id": "18"})
    return tables
