"""Check that approximate results are within their stated error bounds of the exact results."""

import numpy as np
import pytest

from pitchtrace.models import similarity
from pitchtrace.models.similarity_sql import PITCH_PROFILES
from pitchtrace.plans import season, spread
from pitchtrace.plans.season_sql import EXACT_GROUND_COVERED, SORTED_SPEEDS
from pitchtrace.plans.spread_sql import EXACT_WINDOW_MEANS
from pitchtrace.sources.store import Store
from tests.builders import (
    HOME,
    detection_row,
    frame_row,
    match_row,
    player_row,
    write_tables,
)
from tests.compare import assert_rows_equal, to_sorted_rows, run_duckdb


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_players(tmp_path):
    """Write synthetic players, each with positions normally distributed around a random centre."""
    rng = np.random.default_rng(4)
    players = range(1, 801)
    frames = range(100)
    centres = rng.uniform(-30, 30, (len(players) + 1, 1, 2))
    positions = centres + rng.normal(0, 6, (len(centres), len(frames), 2))
    return write_tables(
        tmp_path,
        trackable_object=[
            detection_row(f, obj_id, *positions[obj_id, f])
            for obj_id in players
            for f in frames
        ],
        timeframe=map(frame_row, frames),
        players=[player_row(obj_id, HOME) for obj_id in players],
        match_info=[match_row()],
    )


def test_speed_percentile_rank_error_is_within_half_a_percent(spark, folder):
    speeds_by_player = dict(to_sorted_rows(run_duckdb(SORTED_SPEEDS, folder)))
    estimates = to_sorted_rows(season.approx_speed_percentiles(spark, folder))
    assert [row[:2] for row in estimates] == [
        (obj_id, len(s)) for obj_id, s in speeds_by_player.items()
    ]
    for obj_id, steps, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = np.floor((probability - 0.005) * steps), np.ceil(
                (probability + 0.005) * steps
            )
            low, high = (
                speeds_by_player[obj_id][int(np.clip(rank, 1, steps)) - 1]
                for rank in ranks
            )
            assert low - 1e-6 <= estimate <= high + 1e-6


def test_ground_covered_is_within_five_percent(spark, folder):
    expected = np.array(to_sorted_rows(run_duckdb(EXACT_GROUND_COVERED, folder)))
    actual = np.array(to_sorted_rows(season.approx_ground_covered(spark, folder)))
    assert np.array_equal(actual[:, :2], expected[:, :2])
    assert np.all(
        np.abs(actual[:, 2] - expected[:, 2]) <= np.maximum(0.05 * expected[:, 2], 3)
    )


def test_merging_ground_sketches_is_idempotent(spark, awkward):
    sketches = season.ground_sketches(
        Store(spark, awkward).detections.where("match_id = '8'")
    )
    assert_rows_equal(
        season.merge_ground_sketches(sketches.union(sketches)),
        season.merge_ground_sketches(sketches),
    )


def test_sampled_spread_is_within_ten_percent(spark, folder):
    comparison_sql = f"""
        SELECT e.*, t.frames AS paired_frames, t.mean_distance AS exact, shortest, longest
        FROM estimates e FULL JOIN ({EXACT_WINDOW_MEANS}) t USING (match_id, window_id)"""
    estimates = spread.approx_window_spread(spark, folder)
    for row in (
        run_duckdb(comparison_sql, folder, estimates=estimates).to_pandas().itertuples()
    ):
        assert row.frames == row.paired_frames
        assert 1 <= row.sampled_frames <= max(30, row.frames / 4)
        assert row.shortest - 1e-6 <= row.mean_distance <= row.longest + 1e-6
        assert row.frames < 300 or row.mean_distance == pytest.approx(
            row.exact, rel=0.1
        )


def test_sparse_windows_sample_complete_frames(spark, tmp_path):
    frames = [
        1200 * window + 100 * step
        for window in range(40)
        for step in range(1 + window % 3)
    ]
    triangle = {1: (0, 0), 2: (5, 0), 3: (0, 12)}
    detections = [
        detection_row(frame, obj_id, *xy)
        for frame in frames
        for obj_id, xy in triangle.items()
    ]
    estimates = spread.approx_window_spread(
        spark, write_tables(tmp_path, trackable_object=detections)
    )
    assert to_sorted_rows(estimates, "window_id", "frames", "mean_distance") == [
        (window, 1 + window % 3, pytest.approx((5 + 12 + 13) / 3))
        for window in range(40)
    ]


@pytest.mark.parametrize("folder", ["sample", "awkward", "many_players"], indirect=True)
def test_similar_players_match_exact_nearest_neighbours(spark, folder):
    cell_counts = run_duckdb(PITCH_PROFILES, folder).to_pandas()
    profiles = cell_counts.pivot(
        index="trackable_object", columns="cell", values="frames"
    ).fillna(0)
    profiles = profiles[profiles.sum(axis=1) >= 100]
    profiles = profiles.div(np.linalg.norm(profiles, axis=1), axis=0)
    cosines = profiles @ profiles.T

    actual = to_sorted_rows(similarity.approx_similar_players(spark, folder))
    assert [row[:2] for row in actual] == [
        (obj_id, n) for obj_id in profiles.index for n in range(1, 6)
    ]
    for obj_id, rank, neighbour, cosine in actual:
        exact_cosines = cosines[obj_id].drop(obj_id)
        assert cosine == pytest.approx(exact_cosines[neighbour])
        assert cosine == pytest.approx(exact_cosines.nlargest(rank).iloc[-1])
