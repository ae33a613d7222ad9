"""Check each report against hand-calculated results on small synthetic edge cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from pitchtrace.plans import (
    attack_and_defence,
    physical,
    possession,
    quality,
    season,
    tactics,
)
from tests.builders import (
    AWAY,
    HOME,
    KICK_OFF,
    detection_row,
    frame_row,
    match_row,
    player_row,
    write_tables,
)
from tests.compare import to_sorted_rows

# By default, players 1-6 are the home team (attacking +x first) and 7-9 are the away team.
BASE_TABLES = {
    "players": [
        player_row(obj_id, HOME if obj_id < 7 else AWAY) for obj_id in range(1, 10)
    ],
    "match_info": [match_row(competition_edition_id=3)],
}
CASES = {}


def case(job, expected, detections=(), frames=(), **tables):
    CASES[job] = {
        **BASE_TABLES,
        "trackable_object": detections,
        "timeframe": frames,
        **tables,
    }, expected


def path(obj_id, xs, start=0, y=0, **overrides):
    """Build an object's detections with one x per frame, skipping frames where x is None."""
    return [
        detection_row(f, obj_id, x, y, **overrides)
        for f, x in enumerate(xs, start)
        if x is not None
    ]


def frame_detections(frame, positions):
    return [detection_row(frame, obj_id, *xy) for obj_id, xy in positions.items()]


def possession_rows(pattern, start=0):
    """Build one frame per character: h (home), a (away), - (no possession), space (missing row)."""
    groups = {"h": "home team", "a": "away team", "-": None}
    return [
        frame_row(f, possession_group=groups[c])
        for f, c in enumerate(pattern, start)
        if c != " "
    ]


def carrier_rows(carriers):
    return [
        frame_row(frame, possession_trackable_object=obj_id)
        for frame, obj_id in carriers.items()
    ]


# Home loses the ball at frame 2, recovers it at 6 despite a missing row, loses it at 17 after ten
# missing rows, and recovers it 51 frames later. The final eleven-row gap counts as a stoppage.
case(
    attack_and_defence.ball_recovery_time,
    [("1", "away team", 2, 1, 1, 1.1), ("1", "home team", 2, 2, 1, 2.75)],
    frames=possession_rows("hhaa ah" + " " * 10 + "a" * 51 + "h" + " " * 11 + "a"),
)
# The ball crosses the line undetected, jitters around it, clearly exits and re-enters, then
# jumps into the final third.
case(
    attack_and_defence.final_third_entries,
    [("1", frame, 1, "home team", "left", "pass", None) for frame in (2, 8)],
    path(
        55, [16, None, 18, 17.45, 17.55, 17.45, 17.55, 16.5, 17.55, 16, 30], y=10, z=0.0
    ),
    possession_rows("h" * 11),
)
case(
    attack_and_defence.pass_events,
    [("1", 0, 50, 1, 2, HOME, 0, 0, 8, 6, 10, 8, 1)],
    frame_detections(0, {1: (0, 0), 7: (4, 9), 8: (8, 0), 9: (0, 1)})
    + frame_detections(50, {2: (8, 6)})
    + frame_detections(101, {3: (9, 9)}),
    carrier_rows({0: 1, 50: 2, 101: 3}),
)
case(
    attack_and_defence.passing_options,
    [("1", 1, 2, 0, 1, 11, 3), ("1", 1, 2, 3, 3, 10, None)],
    path(1, [0] * 4)
    + path(2, [10, 12, 10, 10])
    + path(7, [-4, 15])
    + frame_detections(2, {7: (5, 2)}),
    carrier_rows(dict.fromkeys(range(4), 1)),
)
case(
    attack_and_defence.defensive_line_height,
    [("1", 1, HOME, "out", 1, -20, 40)],
    frame_detections(0, {obj_id: (10 * obj_id - 30, 0) for obj_id in range(1, 6)})
    + frame_detections(1, dict.fromkeys(range(1, 5), (0, 0))),
    possession_rows("aa"),
)

# The quarter hour ends at frame 9000, which has a malformed timestamp. Frame 9001 has no frame row.
case(
    physical.running_by_quarter_hour,
    [("1", 1, 1, 0, 0.1, 0.5, 0, 300), ("1", 1, 1, 15, 0.3, 2.5, 2, 500)],
    path(1, [0, 0.5, 1, 2, 3], start=8998),
    [*map(frame_row, (8998, 8999, 9002)), frame_row(9000, timestamp="0:15:00.00")],
)
case(
    physical.player_match_report,
    [
        ("1", 1, HOME, 1, "Player 1", 0.1, 1, 600, 36, 1),
        ("1", 2, HOME, 2, "Player 2", 0.2, 1, 300, 18, 1),
        ("1", 3, HOME, 3, "Player 3", 0.1, 0, 0, 0, 3),
    ],
    path(1, [0, 1, 2.2]) + path(2, [0, 0.5, 1]) + path(3, [0, 0]) + path(99, [0, 1]),
)
case(
    physical.speed_zone_distance,
    [
        ("1", 1, 0, "jog", 1, 0.2),
        ("1", 1, 0, "sprint", 1, 0.7),
        ("1", 1, 1, "walk", 1, 0.19),
    ],
    path(1, [0, 0.19, 0.39, 1.09]),
    [frame_row(1)],
)
case(
    physical.distance_by_possession,
    [
        ("1", 7, "in", AWAY, 1, 0.5),
        ("1", 7, "out", AWAY, 1, 1),
        ("1", 7, "unknown", AWAY, 2, 0.5),
    ],
    path(7, [0, 1, 1.5, 1.75, 2]),
    possession_rows("aha-"),
)
case(
    physical.sprint_detection,
    [("1", 1, 1, 10, 10, 36, None), ("1", 1, 41, 50, 10, 36, 31)],
    path(1, range(11)) + path(1, range(10), start=20) + path(1, range(11), start=40),
)
# Five stationary steps, then three steps (player 1) or two (player 2) at exactly 3 m/s^2.
case(
    physical.acceleration_efforts,
    [("1", 1, 3, 1, 0), ("1", 2, 2, 0, 0)],
    path(1, [0] * 6 + [0.15, 0.3, 0.45]) + path(2, [0] * 6 + [0.15, 0.3]),
)

case(
    tactics.team_shape_by_frame,
    [("1", 0, HOME, 5, 4, 3, 8, 6, 4, 48), ("1", 0, AWAY, 2, 1, 0, 2, 0, 1, 0)],
    frame_detections(
        0, {1: (0, 0), 2: (8, 0), 3: (8, 6), 4: (0, 6), 5: (4, 3), 7: (0, 0), 8: (2, 0)}
    ),
)
case(
    tactics.marking_pairs,
    [
        ("1", 1, 7, 1, 5, 0.5),
        ("1", 1, 8, 1, 1, 0.5),
        ("1", 7, 1, 1, 5, 1),
        ("1", 8, 1, 2, 3, 1),
    ],
    path(1, [0, 0, 0]) + path(7, [5]) + path(8, [-5, 1]),
)
case(
    tactics.pressure_on_carrier,
    [("1", 0, 1, HOME, 7, 5, 2), ("1", 1, 1, HOME, None, None, 0)],
    path(1, [0, 0])
    + frame_detections(0, {2: (1, 0), 7: (3, 4), 8: (-5, 0), 9: (5.01, 0)}),
    carrier_rows({0: 1, 1: 1, 2: 1}),
)
# The middle of the 21 grid columns is equidistant; the lower object id breaks the tie.
case(
    tactics.space_control,
    [("1", 0, HOME, 1, 11 * 14, 11 / 21), ("1", 0, AWAY, 1, 10 * 14, 10 / 21)],
    path(1, [-1, 0]) + path(7, [1]),
)
case(
    tactics.player_heatmap,
    [(7, -1, -1, 2, 2 / 3), (7, 1, 0, 1, 1 / 3)],
    path(7, [0.1, 5, 5, 5], y=1),
    [frame_row(0), frame_row(1), frame_row(2, period=2)],
)
case(
    tactics.average_positions,
    [("1", 1, 1, HOME, 4, 3, 0, 1, 0, 17**0.5)],
    path(1, [0, 0, 2, 10, 99]),
    possession_rows("----"),
)

case(
    possession.possession_share,
    [("1", 1, None, None, 3, 1, 1, 0.75)],
    frames=possession_rows("hh-a h"),
)
case(
    possession.possession_spells,
    [
        ("1", 0, 1, 1, "home team", 0, True),
        ("1", 2, 2, 1, "away team", 0, False),
        ("1", 4, 4, 1, "away team", 0, False),
    ],
    frames=possession_rows("hha a-"),
)
case(
    possession.pass_network,
    [
        ("1", 1, 2, "pass", 1, 5),
        ("1", 2, 7, "turnover", 1, 0.1),
        ("1", 8, 99, "unknown", 1, 0.2),
    ],
    frames=carrier_rows({0: 1, 50: 2, 51: 7, 102: 8, 104: 99}),
)
# The passer's PageRank is 0.15 / 2 + 0.85 / 2 times the receiver's, and the two sum to 1.
case(
    possession.pass_network_rank,
    [(HOME, 1, 1, 0, 20 / 57), (HOME, 2, 0, 1, 37 / 57)],
    frames=carrier_rows({0: 1, 5: 2}),
)
case(
    possession.ball_flights,
    [("1", 1, 3, 2, 3, 2)],
    [
        detection_row(frame, 55, frame, 0, z=z)
        for frame, z in enumerate([1, 1.5, 3, 3, 1, 2, 2])
    ],
)
# The first zone has one transition to the second zone and one turnover.
case(
    possession.zone_progress_value,
    [(0, 0, 2, 0.5), (2, 0, 1, 1)],
    [
        detection_row(f, 55, x, 0, z=0.0)
        for f, x in {0: 0, 10: 29.9, 20: 30, 40: 9, 50: 9}.items()
    ],
    possession_rows("h" * 50 + "a"),
)

case(
    quality.match_coverage_report,
    [("1", 0, 3, 3, 2, 1, 1, 1, 4, 2)],
    path(1, [0]) + path(55, [0], start=1, z=0.0) + path(None, [0]) * 2,
    [frame_row(0, timestamp="noon"), frame_row(3, timestamp=None)],
)
case(
    quality.frame_gap_report,
    [("1", 2, 4, 1, 2), ("1", 6, 6, 0, 1)],
    path(1, [None, 0, None, None, None, 0, None, 0]),
    possession_rows("---     -"),
)
case(
    quality.clock_breaks,
    [("1", 1, 20, "00:00:01.00", 10, "00:00:01.00", -1000)],
    frames=[
        frame_row(10),
        frame_row(20, timestamp="00:00:01.00"),
        frame_row(30, period=2),
    ],
)
case(
    quality.identity_conflicts,
    [("1", 1, 0, 1, 3, 4)],
    path(1, [0, 0, 0])
    + path(1, [3], track_id=5)
    + path(1, [4], 1, track_id=6)
    + path(1, [9], 2),
)
case(
    quality.track_quality,
    [("1", 5, 0, 4, 4, 2, 1, 1, 1)],
    path(2, [0], track_id=5)
    + path(None, [4.4, 8.9], 1, track_id=5)
    + path(1, [99], 4, track_id=5),
)
case(
    quality.lineup_tracking_check,
    [
        ("1", 1, "player", 2),
        ("1", 2, "not_seen", 0),
        ("1", 3, "bench", 0),
        ("1", 4, "unknown", 1),
    ],
    path(1, [0, 0]) * 2 + path(4, [0]),
    players=[
        player_row(1, HOME),
        player_row(2, HOME),
        player_row(3, HOME, start_time=None),
    ],
)
case(
    quality.camera_view_check,
    [("1", 0, 12, 3, 1)],
    frame_detections(0, {1: (1, 1), 2: (4, 2), 3: (4.01, 2)}) * 2,
    [frame_row(0, a=0, b=0, c=0, d=3, e=4, f=3, g=4, h=0), frame_row(1, a=0)],
)
# The player is substituted after one second, at frame 10.
case(
    quality.player_screen_time,
    [("1", 1, HOME, 10, 2, 1, 0.2)],
    path(1, [0, 0, 0], start=8),
    possession_rows("-" * 20),
    players=[
        player_row(1, HOME, end_time="00:00:01"),
        player_row(2, HOME, start_time=None),
    ],
)

# The steps at frames 1 and 3001 fit in one window, but those at 1 and 3002 do not.
case(
    season.season_intensity_leaders,
    [(3, 1, 2, "1", 2, 1), (3, 2, 1, "1", 1, 1)],
    path(1, [0, 1])
    + path(1, [0, 1], start=3001)
    + path(2, [0, 1])
    + path(2, [0, 1], start=3000),
)
case(
    season.distance_rollup,
    [
        ("all", None, None, None, 1, 2, 1.5, 1),
        ("competition", None, None, None, 1, 2, 1.5, 1),
        ("edition", None, 3, None, 1, 2, 1.5, 1),
        ("team", None, 3, HOME, 1, 1, 1, 1),
        ("team", None, 3, AWAY, 1, 1, 0.5, 0),
    ],
    path(1, [0, 1]) + path(7, [0, 0.5]),
)
# The later matches are on days 7 and 28, just as the first drops out of the acute and chronic
# windows respectively.
case(
    season.acute_chronic_load,
    [
        (1, date(2025, 7, 12), 1, 1, 0.25, 4),
        (1, date(2025, 7, 19), 1, 1, 0.5, 2),
        (1, date(2025, 8, 9), 1, 1, 0.5, 2),
    ],
    [row for day in (0, 7, 28) for row in path(1, [0, 1], match_id=str(day))],
    players=[player_row(1, HOME, match_id=str(day)) for day in (0, 7, 28)],
    match_info=[
        match_row(str(day), date_time=KICK_OFF + timedelta(day)) for day in (0, 7, 28)
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, each on its own tables, and yield futures by job."""
    tests = [item for item in request.session.items if item.module is request.module]

    def run_job(job, folder):
        return to_sorted_rows(job(spark, write_tables(folder, **CASES[job][0])))

    with ThreadPoolExecutor(4) as pool:
        jobs = (test.callspec.params["job"] for test in tests)
        yield {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp("case"))
            for job in jobs
        }


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_calculated_result(job, results):
    assert results[job].result() == [pytest.approx(row) for row in CASES[job][1]]
