"""Evaluate models on held-out data or on synthetic matches with known ground truth."""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest

from pitchtrace.models import (
    anonymous_tracks,
    forecast,
    formations,
    off_camera,
    possession_side,
    roles,
    running_styles,
    similarity,
)
from pitchtrace.models.forecast_sql import FORECAST_CASES
from pitchtrace.models.possession_side_sql import FRAMES_TO_INFER
from pitchtrace.models.running_styles_sql import SPEED_SHARES
from pitchtrace.sources.store import Store
from pitchtrace.tracking.lineups import GOALKEEPER
from pitchtrace.tracking.positions import filter_identified
from pitchtrace.units import TRACK_KEY
from pitchtrace.workspace import stage
from tests.builders import (
    AWAY,
    HOME,
    detection_row,
    frame_row,
    match_row,
    player_row,
    read_tables,
    write_tables,
)
from tests.compare import assert_rows_equal, to_sorted_rows, run_duckdb

STORE_TABLES = ("trackable_object", "timeframe", "players", "match_info")


@pytest.fixture(scope="module")
def tracks_to_hide(sample):
    """Sample 10% of single-player tracks of at least two seconds and map each to its player."""
    single_object_sql = """
        SELECT match_id, track_id, min(t.trackable_object) AS trackable_object
        FROM trackable_object t GROUP BY ALL
        HAVING count(DISTINCT t.trackable_object) = 1 AND count(*) >= 20"""
    player_tracks_sql = f"FROM ({single_object_sql}) SEMI JOIN players USING (match_id, trackable_object)"
    tracks = to_sorted_rows(run_duckdb(player_tracks_sql, sample))
    return {
        row[:2]: row[2] for row in random.Random(0).sample(tracks, len(tracks) // 10)
    }


def test_running_styles_have_exact_speed_shares_and_compact_clusters(spark, sample):
    result = running_styles.cluster_running_profiles(spark, sample).toArrow()
    assert_rows_equal(result.drop_columns("cluster"), run_duckdb(SPEED_SHARES, sample))

    clusters = result["cluster"].to_numpy()
    points = result.to_pandas().filter(like="share").values
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    assert (
        np.square(points - centroids[clusters]).mean()
        <= 0.4 * points.var(axis=0).mean()
    )


def test_role_prediction_beats_majority_class_baseline(spark, sample):
    labelled = roles.predict_player_role(spark, sample).toPandas().dropna(subset="role")
    baseline_accuracy = labelled["role"].value_counts(normalize=True).max()
    assert (
        np.mean(labelled["role"] == labelled["predicted_role"])
        >= baseline_accuracy + 0.2
    )


def test_role_prediction_excludes_own_match_from_training(spark, tmp_path):
    role_by_match = {"1": "Winger", "2": "Substitute", "3": None, "4": None}
    folder = write_tables(
        tmp_path,
        trackable_object=[
            detection_row(f, 1, f, 0, match_id=m)
            for m in role_by_match
            for f in range(50)
        ],
        players=[
            player_row(1, None, match_id=m, player_role_name=r)
            for m, r in role_by_match.items()
        ],
    )
    predictions = to_sorted_rows(
        roles.predict_player_role(spark, folder), "role", "predicted_role"
    )
    assert predictions == [(None, "Winger")] * 3 + [("Winger", None)]


def test_possession_is_inferred_outside_the_first_half(spark, sample):
    result = possession_side.predict_possession_side(spark, sample).toArrow()
    assert_rows_equal(result.select(range(3)), run_duckdb(FRAMES_TO_INFER, sample))
    labelled = result.to_pandas().dropna(subset="possession_group")
    assert labelled["home_probability"].between(0, 1).all()
    assert np.mean(labelled["possession_group"] == labelled["predicted_group"]) >= 0.7


def test_forecast_beats_stationary_baseline(spark, sample):
    result_df = forecast.forecast_player_position(spark, sample)
    expected = run_duckdb(FORECAST_CASES, sample)
    assert_rows_equal(
        result_df.drop("forecast_x", "forecast_y"), expected.drop_columns(["x", "y"])
    )

    merged = result_df.toPandas().merge(expected.to_pandas().dropna())
    error = np.hypot(
        merged.forecast_x - merged.actual_x, merged.forecast_y - merged.actual_y
    )
    baseline_error = np.hypot(merged.x - merged.actual_x, merged.y - merged.actual_y)
    assert error.mean(skipna=False) <= 0.8 * baseline_error.mean()


def test_forecast_does_not_leak_future_frames(spark, tmp_path):
    # Two players run side by side until one reverses direction in the second half.
    rows = [detection_row(frame, 1, frame / 2, 0) for frame in range(100)]
    rows += [
        detection_row(frame, 2, min(frame, 160 - frame) / 2, 0) for frame in range(100)
    ]
    frames = [frame_row(frame, period=1 + frame // 50) for frame in range(100)]
    folder = write_tables(tmp_path, trackable_object=rows, timeframe=frames)
    at_turn_df = forecast.forecast_player_position(spark, folder).where("frame = 80")
    assert np.allclose(
        to_sorted_rows(at_turn_df, "actual_x", "forecast_x"), [(35, 45), (45, 45)]
    )


def test_masked_tracks_are_reidentified(spark, sample, tracks_to_hide, tmp_path):
    tables = read_tables(sample, *STORE_TABLES)
    for row in tables["trackable_object"]:
        if (row["match_id"], row["track_id"]) in tracks_to_hide:
            row["trackable_object"] = None
    folder = write_tables(tmp_path, **tables)
    identities_df = stage(
        anonymous_tracks.identify_anonymous_tracks(spark, folder), "identities"
    )

    predicted = {
        row[:2]: row[2]
        for row in to_sorted_rows(identities_df, *TRACK_KEY, "trackable_object")
    }
    is_correct = [
        predicted[track] == player
        for track, player in tracks_to_hide.items()
        if predicted[track]
    ]
    assert len(is_correct) >= 0.7 * len(tracks_to_hide)
    assert np.mean(is_correct) >= 0.85

    detections_df = Store(spark, folder).detections
    enriched_df = anonymous_tracks.with_identities(detections_df, identities_df)
    assert enriched_df.count() == detections_df.count()
    assert filter_identified(enriched_df).count() >= filter_identified(
        detections_df
    ).count() + 20 * len(is_correct)


def test_off_camera_estimates_are_close_to_held_out_positions(
    spark, sample, tracks_to_hide, tmp_path
):
    tables = read_tables(sample, *STORE_TABLES)
    held_out = []
    rows, tables["trackable_object"] = tables["trackable_object"], []
    for row in rows:
        is_held_out = (row["match_id"], row["track_id"]) in tracks_to_hide
        (held_out if is_held_out else tables["trackable_object"]).append(row)
    folder = write_tables(tmp_path, **tables)
    result = (
        off_camera.estimate_off_camera_positions(spark, folder).toArrow().to_pandas()
    )

    join_keys = ["match_id", "frame", "trackable_object"]
    assert not result.dropna(subset=join_keys).duplicated(join_keys).any()
    assert result[["x", "y"]].notna().all(axis=None)
    assert result.groupby(["match_id", "frame"]).size().median() == 22
    merged = result[~result["observed"]].merge(
        pd.DataFrame(held_out), on=join_keys, suffixes=("", "_true")
    )
    assert np.hypot(merged.x - merged.x_true, merged.y - merged.y_true).mean() <= 5


def test_every_fielded_player_has_a_position_in_every_frame_of_a_period(
    spark, tmp_path
):
    lineup = [player_row(player, HOME) for player in range(1, 48)]
    lineup += [
        player_row(48, None),
        player_row(None, AWAY, id=49),
        player_row(None, AWAY, id=50),
    ]
    lineup += [
        player_row(49, AWAY, match_id="2"),
        player_row(51, AWAY, start_time=None),
    ]
    folder = write_tables(
        tmp_path,
        trackable_object=[
            detection_row(frame, player, 1, 2)
            for frame in range(5)
            for player in (1, 49)
        ],
        timeframe=[frame_row(0), frame_row(2, period=None), frame_row(3)],
        players=lineup,
        match_info=[match_row()],
    )
    result_df = off_camera.estimate_off_camera_positions(spark, folder)
    assert to_sorted_rows(
        result_df, "frame", "player_id", "trackable_object", "team_id", "observed"
    ) == [
        (
            frame,
            player,
            player if player < 50 else None,
            HOME if player < 48 else AWAY,
            player in (1, 49),
        )
        for frame in range(4)
        for player in range(1, 51)
    ]


def test_single_frame_track_is_identified_only_if_it_fits_closely(spark, tmp_path):
    rows = [
        detection_row(f, player, f / 2, 10 * player)
        for f in range(40)
        for player in (1, 2)
        if f != 20
    ]
    rows += [
        detection_row(20, None, 10, 10, track_id=8),
        detection_row(20, None, 10, 25, track_id=9),
    ]
    folder = write_tables(
        tmp_path,
        trackable_object=rows,
        timeframe=map(frame_row, range(40)),
        players=[player_row(1, HOME), player_row(2, HOME)],
        match_info=[match_row()],
    )
    result_df = anonymous_tracks.identify_anonymous_tracks(spark, folder)
    assert to_sorted_rows(result_df, "track_id", "trackable_object") == [
        (8, 1),
        (9, None),
    ]


def test_unobserved_goalkeeper_position_is_imputed_from_other_goalkeepers(
    spark, tmp_path
):
    goalkeepers = [("1", 1, HOME), ("2", 2, AWAY)]
    folder = write_tables(
        tmp_path,
        trackable_object=[detection_row(0, 1, -40, 0), detection_row(0, 9, 40, 0)],
        timeframe=[frame_row(0, match_id=match) for match in "12"],
        players=[
            player_row(*ids, match_id=m, player_role_name=GOALKEEPER)
            for m, *ids in goalkeepers
        ],
        match_info=map(match_row, "12"),
    )
    result_df = off_camera.estimate_off_camera_positions(spark, folder)
    assert to_sorted_rows(result_df, "match_id", "x", "observed") == [
        ("1", -40, True),
        ("2", pytest.approx(40), False),
    ]


def test_off_camera_estimates_do_not_depend_on_block_or_squad_size(
    spark, awkward, monkeypatch
):
    baseline = off_camera.estimate_off_camera_positions(spark, awkward).toArrow()
    monkeypatch.setattr("pitchtrace.operators.timeline.MIN_BLOCK_LENGTH", 10**6)
    monkeypatch.setattr(off_camera, "SQUAD_PLAYERS", 9)
    assert_rows_equal(
        baseline, off_camera.estimate_off_camera_positions(spark, awkward)
    )


def test_formation_change_is_detected_with_partial_camera_coverage(spark, tmp_path):
    rng, rows = random.Random(3), []
    frames = range(1500, 4500)
    templates = [formations.get_formation_template(name) for name in ("4-4-2", "3-5-2")]
    for frame in frames:
        play_x = 20 * math.sin(frame / 90)
        for player, (x, y) in enumerate(templates[frame >= 3000], start=1):
            if abs(x - play_x / 2) < 16:
                rows.append(
                    detection_row(
                        frame, player, rng.gauss(x + play_x, 2), rng.gauss(y, 2)
                    )
                )
    folder = write_tables(
        tmp_path,
        trackable_object=rows,
        timeframe=map(frame_row, frames),
        players=[player_row(player, HOME) for player in range(1, 11)],
        match_info=[match_row()],
    )
    result_df = formations.detect_formations(spark, folder)
    assert to_sorted_rows(
        result_df, "first_frame", "last_frame", "previous_formation", "formation"
    ) == [
        (1500, 2999, None, "4-4-2"),
        (3000, 4499, "4-4-2", "3-5-2"),
    ]


def test_every_tracked_team_has_a_formation_or_a_reason_code(spark, tmp_path):
    # The home lineup has one outfield player too many.
    positions = [*formations.get_formation_template("4-4-2"), (0, 6)]
    lineup = [player_row(player, HOME) for player in range(1, 12)] + [
        player_row(20, AWAY)
    ]
    rows = [
        detection_row(f, player, *xy)
        for f in range(30)
        for player, xy in enumerate(positions, 1)
    ]
    folder = write_tables(
        tmp_path,
        trackable_object=[
            *rows,
            detection_row(0, 20, 0, 0),
            detection_row(0, 1, 0, 0, match_id="2"),
        ],
        timeframe=[*map(frame_row, range(30)), frame_row(0, match_id="2")],
        players=[*lineup, player_row(1, HOME, match_id="2")],
        match_info=[match_row(), match_row("2", home_team_side=None)],
    )
    result_df = formations.detect_formations(spark, folder)
    assert to_sorted_rows(result_df, "match_id", "team_id", "formation", "reason") == [
        ("1", HOME, "4-4-2", None),
        ("1", AWAY, None, "too_little_seen"),
        ("2", HOME, None, "unknown_direction"),
    ]


def test_similar_play_is_found_in_another_match_regardless_of_attack_direction(
    spark, tmp_path
):
    # Each play is (match ID, first frame, possession group, ball displacement per frame).
    plays = [
        ("1", 0, "home team", (1, 0.5)),
        ("1", 100, "home team", (1, 0.5)),
        ("2", 0, "away team", (-1, -0.5)),
        ("2", 100, "home team", (-1, -0.5)),
    ]
    ball_rows = []
    frames = [frame_row(500, possession_group="home team")]
    for (match, first_frame, group, (dx, dy)), step in itertools.product(
        plays, range(30)
    ):
        ball_rows.append(
            detection_row(
                first_frame + step, 55, step * dx, step * dy, z=0.0, match_id=match
            )
        )
        frames.append(
            frame_row(first_frame + step, match_id=match, possession_group=group)
        )
    folder = write_tables(
        tmp_path,
        trackable_object=ball_rows,
        timeframe=frames,
        match_info=map(match_row, "12"),
    )
    result_df = stage(similarity.find_similar_plays(spark, folder), "plays")
    assert to_sorted_rows(result_df.where("place IS NULL")) == [
        ("1", 500, 500, *[None] * 5)
    ]
    similar_df = result_df.where("match_id = '1' AND first_frame = 0")
    nearest, second = to_sorted_rows(
        similar_df, "place", "similar_match_id", "similar_first_frame", "distance"
    )
    assert nearest == (1, "2", 0, 0.0)
    assert second[:3] == (2, "2", 100) and second[3] > 10
