"""Check that jobs over full fact tables avoid unnecessary shuffles, copies and file scans."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitchtrace.models import anonymous_tracks, off_camera
from pitchtrace.plans import attack_and_defence, redelivery, tactics, tactics_sql
from pitchtrace.sources.inbox import TableInbox
from pitchtrace.sources.store import FACT_TABLES, Store
from pitchtrace.tracking import lineups, positions
from tests.builders import (
    AWAY,
    HOME,
    build_inbox_tables,
    detection_row,
    frame_row,
    match_row,
    player_row,
    tracking_line,
    write_tables,
)
from tests.compare import assert_rows_equal, to_sorted_rows, run_duckdb


@pytest.fixture
def play(tmp_path):
    """Write a synthetic match: 1 passes to 2, who is briefly unidentified; frame 22 is skewed."""
    gap_frames = range(20, 25)
    rows = [
        detection_row(f, obj_id, f / 2, obj_id) for f in range(40) for obj_id in (1, 3)
    ]
    rows += [
        detection_row(f, 2, 9 + f / 2, 2) for f in range(40) if f not in gap_frames
    ]
    rows += [detection_row(f, None, 9 + f / 2, 2, track_id=8) for f in gap_frames]
    rows += [
        detection_row(22, obj_id, n, 40, track_id=n)
        for n in range(50, 60)
        for obj_id in (n, None)
    ]
    return write_tables(
        tmp_path / "play",
        trackable_object=rows,
        timeframe=[
            frame_row(f, possession_trackable_object=1 + (f > 9)) for f in range(40)
        ],
        players=[player_row(1, HOME), player_row(2, HOME), player_row(3, AWAY)],
        match_info=[match_row()],
    )


@pytest.fixture
def plan(spark, play, capsys, setting, monkeypatch):
    """Return a function that captures a job's physical plan with size-based broadcasts disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "1000")
    monkeypatch.setattr("pitchtrace.operators.joins.BROADCAST_ROWS", -1)

    def explain(job):
        job(spark, play).explain()
        return capsys.readouterr().out

    return explain


def get_plan_operators_between(plan_text, downstream_op, upstream_op):
    """Return the plan between the first ``upstream_op`` and the nearest ``downstream_op`` above."""
    prefix = plan_text[: plan_text.index(upstream_op)]
    return prefix[prefix.rindex(downstream_op) :]


def test_off_camera_estimation_scans_detections_once_without_salted_join(plan):
    plan_text = plan(off_camera.estimate_off_camera_positions)
    assert len(re.findall(r"FileScan.*/pictures-", plan_text)) == 1
    assert "salt" not in plan_text


def test_estimates_are_scored_against_tracks_without_shuffle_or_join(plan):
    plan_text = plan(anonymous_tracks.identify_anonymous_tracks)
    assert not re.search(
        "Exchange|Join",
        get_plan_operators_between(plan_text, "partial_avg", "CoGroupsInArrow"),
    )


def test_points_join_to_frame_estimates_under_skew(spark, play, monkeypatch):
    store = Store(spark, play)
    estimate_cols = ["x", "y", "likely_error"]
    anonymous = store.detections.filter("trackable_object IS NULL")
    points = anonymous.select("match_id", "frame", "track_id")
    imputed = off_camera.full_positions(store).filter("NOT observed")
    expected = points.join(imputed, ["match_id", "frame"]).select(
        *points.columns, "trackable_object", *estimate_cols
    )
    monkeypatch.setattr("pitchtrace.tracking.positions.CROWD_ROWS", 5)
    for squad_size in (48, 2):
        monkeypatch.setattr(off_camera, "SQUAD_PLAYERS", squad_size)
        actual = off_camera.with_missing_players(store, points)
        actual = actual.select(
            *points.columns, "trackable_object", "estimate.*"
        ).toArrow()
        assert len(actual) == 15
        assert_rows_equal(actual, expected)


@pytest.fixture
def merge_beside_an_unreadable_match(spark, tmp_path):
    """Return a function that merges one match while another match's partition is unreadable."""
    delivered_id = "a:b %c [1]*}"
    feeds = {delivered_id: [tracking_line(6, [])]}
    folder = write_tables(
        tmp_path / "source",
        trackable_object=[
            detection_row(5, 1, 1, 1, match_id=match_id)
            for match_id in (delivered_id, "2")
        ],
        timeframe=[frame_row(5, match_id=match_id) for match_id in (delivered_id, "2")],
        **build_inbox_tables(feeds, feeds, {}),
    )
    source = Store(spark, folder)
    target = Store(spark, str(tmp_path / "target"))
    target.write_all(
        {table: source.read(table) for table in FACT_TABLES}, by_match=True
    )

    def merge(merge_fn):
        backups = {
            file: file.read_bytes()
            for file in tmp_path.glob("target/*/match_id=2/part-*")
        }
        assert len(backups) == 2
        for file in backups:
            # Corrupt the file so that any task that opens it fails.
            file.write_bytes(b"not a Parquet file")
        actions = to_sorted_rows(
            merge_fn(target, TableInbox.open(spark, folder)), "action"
        )
        for file, content in backups.items():
            file.write_bytes(content)
        return actions, target

    return merge


def test_pass_events_shuffles_only_pass_frames(spark, play, monkeypatch):
    shuffled_counts = []
    original_frame_positions = lineups.frame_positions

    def spy_frame_positions(detections, *args):
        shuffled_counts.append(detections.count())
        return original_frame_positions(detections, *args)

    monkeypatch.setattr(lineups, "frame_positions", spy_frame_positions)
    passes = attack_and_defence.pass_events(spark, play)
    assert to_sorted_rows(passes, "from_frame", "to_frame", "progress") == [
        (9, 10, 9.5)
    ]
    assert shuffled_counts == [6]


def test_saturated_bloom_filter_does_not_leak_false_positives(spark, play, monkeypatch):
    monkeypatch.setattr("pitchtrace.operators.joins.SIEVE_WORDS", 1)
    frames = spark.range(38, 500).selectExpr("'1' AS match_id", "id AS frame")
    actual = lineups.attacking_positions(Store(spark, play), at=frames)
    assert to_sorted_rows(actual, "frame") == [(38,)] * 3 + [(39,)] * 3


def test_average_positions_reuses_deduplication_shuffle(plan):
    operators = get_plan_operators_between(
        plan(tactics.average_positions), "functions=[count(1)", "Window ["
    )
    assert not re.search("Exchange|Join", operators)


@pytest.mark.parametrize("crowd_rows", [1000, 5])
def test_space_control_shuffles_positions_once(plan, monkeypatch, crowd_rows):
    monkeypatch.setattr(positions, "CROWD_ROWS", crowd_rows)
    # The single skewed frame is under the broadcast threshold, but the three players are not.
    monkeypatch.setattr("pitchtrace.operators.joins.BROADCAST_ROWS", 2)
    operators = get_plan_operators_between(
        plan(tactics.space_control), "EvalPython", "FileScan"
    )
    [shuffle] = re.findall("Exchange .*", operators)
    assert "passage" in shuffle


@pytest.mark.parametrize("crowd_rows", [1000, 20, 5])
def test_counting_by_passage_detects_same_skewed_frames(
    spark, play, monkeypatch, crowd_rows
):
    monkeypatch.setattr(positions, "CROWD_ROWS", crowd_rows)
    detections = positions.filter_identified_people(Store(spark, play).detections)
    _, skewed = positions.crowded_frames(detections, by_passage=True).split(detections)
    actual = [] if skewed is None else to_sorted_rows(skewed, "frame")
    assert actual == ([(22,)] * 12 if crowd_rows < 12 else [])


@pytest.mark.parametrize(
    ("broadcast_rows", "crowd_rows"), [(100, 1000), (0, 1000), (0, 10)]
)
def test_space_control_handles_dirty_data(
    spark, tmp_path, monkeypatch, broadcast_rows, crowd_rows
):
    monkeypatch.setattr("pitchtrace.operators.joins.BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(positions, "CROWD_ROWS", crowd_rows)
    # Player 1 is listed twice, 3 has no team, 4 is unlisted, and every detection is duplicated.
    x_by_object = {1: -11, 2: 10, 3: 30, 4: -30, None: 0}
    rows = [
        detection_row(frame, obj_id, x, 0, match_id=match_id)
        for match_id in ("1", "unlisted", None)
        for frame in (None, -21, -1, 0, 19, 20, 1200)
        for obj_id, x in x_by_object.items()
    ]
    rows += [
        detection_row(19, 2, 40, 0, track_id=0),
        detection_row(19, 1, 45, 0, track_id=9),
    ]
    lineup = [(1, HOME), (1, AWAY), (2, AWAY), (3, None), (None, HOME)]
    players = [
        player_row(*entry, match_id=match_id)
        for entry in lineup
        for match_id in ("1", None)
    ]
    folder = write_tables(tmp_path, trackable_object=rows * 2, players=players)

    control = tactics.space_control(spark, folder).toArrow()
    windowed_rows = control.filter(control["window_id"].is_valid())
    assert_rows_equal(windowed_rows, run_duckdb(tactics_sql.SPACE_CONTROL, folder))
    null_window_rows = control.filter(control["window_id"].is_null())
    assert to_sorted_rows(null_window_rows, "team_id", "frames", "spots") == [
        (HOME, 1, 140),
        (AWAY, 1, 154),
    ]


def test_totals_refresh_scans_stored_match_stats_once(
    spark, play, plan, tmp_path, monkeypatch
):
    target = redelivery.PlayerTotals(Store(spark, str(tmp_path / "target")))
    target.start_from(Store(spark, play).detections)
    upserts = []
    feeds = {"1": [tracking_line(0), tracking_line(1)]}
    monkeypatch.setattr(target.totals, "upsert", upserts.append)
    target.apply(
        TableInbox.open(
            spark, write_tables(tmp_path, **build_inbox_tables(feeds, feeds, {}))
        )
    )
    plan_text = plan(lambda *_: upserts[0])
    assert len(re.findall(r"FileScan.*/match_figures", plan_text)) == 1
    assert plan_text.count("FileScan") == 3


def test_emptied_match_lookup_runs_once_and_skips_new_tables(spark, play, tmp_path):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf
    def count_calls(number):
        udf_calls.add(1)
        return str(number)

    matches = spark.range(1, 2).select(
        count_calls.asNondeterministic()("id").alias("match_id")
    )
    frames = Store(spark, play).timeframe
    target = Store(spark, str(tmp_path / "target"))
    target.replace_matches("timeframe", frames, matches)
    assert (udf_calls.value, target.timeframe.count()) == (0, 40)
    target.replace_matches("timeframe", frames.limit(0), matches)
    assert (udf_calls.value, target.timeframe.count()) == (1, 0)
