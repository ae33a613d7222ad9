"""Check that the hot-key and large-lookup code paths give the same results as the default paths."""

import pytest

from pitchtrace.plans import (
    attack_and_defence,
    cleaning,
    feed_report,
    intensity,
    physical,
    possession,
    quality,
    redelivery,
    season,
    spread,
    tactics,
    views,
)
from pitchtrace.streaming import deliveries, positions
from tests.compare import assert_rows_equal, run_duckdb
from tests.exact_jobs import REFERENCE_SQL_BY_JOB

JOBS = [
    intensity.most_intense_five_minutes,
    intensity.player_positions_with_clock,
    intensity.step_distance,
    intensity.rolling_distance,
    intensity.peak_demand_curve,
    intensity.post_peak_drop,
    intensity.top_intense_intervals,
    spread.highest_spread_two_minutes,
    spread.pair_distance,
    spread.sliding_highest_spread,
    spread.team_spread_by_possession,
    spread.spread_intensity_correlation,
    views.window_spread_sql,
    feed_report.raw_feed_match_report,
    cleaning.fill_short_gaps,
    cleaning.resample_per_second,
    cleaning.filter_track_noise,
    cleaning.stitch_tracks,
    physical.sprint_detection,
    physical.acceleration_efforts,
    season.season_intensity_leaders,
    quality.frame_gap_report,
    quality.clock_breaks,
    quality.identity_conflicts,
    quality.track_quality,
    quality.camera_view_check,
    quality.player_screen_time,
    tactics.team_shape_by_frame,
    tactics.marking_pairs,
    tactics.pressure_on_carrier,
    tactics.space_control,
    tactics.player_heatmap,
    tactics.average_positions,
    tactics.player_groups_by_frame,
    possession.possession_spells,
    possession.pass_network,
    possession.ball_flights,
    attack_and_defence.passing_options,
    attack_and_defence.final_third_entries,
    attack_and_defence.ball_recovery_time,
    redelivery.compare_redelivered_matches,
    deliveries.stream_late_frames,
    positions.stream_player_intensity,
    positions.stream_visibility_sessions,
]


@pytest.fixture(scope="module")
def folder(awkward, tight_limits):
    return awkward


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql_with_hot_keys(job, results, folder):
    assert_rows_equal(
        results[job].result(), run_duckdb(REFERENCE_SQL_BY_JOB[job], folder)
    )
