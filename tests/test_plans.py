"""Test the physical plan properties that determine how jobs scale."""

import re

import pytest

from pitchtrace.plans import intensity, physical, spread, tactics, views
from pitchtrace.sources.store import Store
from pitchtrace.tracking.positions import frame_positions, filter_identified_people
from pitchtrace.workspace import get_shared_folder, stage


@pytest.fixture
def plan(spark, sample, capsys, setting):
    """Return a function that gets a job's plan, with auto-broadcast off to mimic large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(job):
        job(spark, sample).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        intensity.step_distance,
        intensity.rolling_distance,
        physical.acceleration_efforts,
    ],
)
def test_time_series_jobs_shuffle_once_and_use_no_python_udfs(plan, job):
    plan_text = plan(job)
    assert plan_text.count("Exchange") == 1
    assert re.search(r"PushedFilters: \[[^]]*IsNull\(z\)", plan_text)
    assert "Python" not in plan_text


def test_five_minute_sums_use_only_unbounded_preceding_windows(plan):
    lower_bounds = re.findall(
        r"RangeFrame, ([^,]+),", plan(intensity.most_intense_five_minutes)
    )
    assert set(lower_bounds) == {"unboundedpreceding$()"}


def test_spread_avoids_self_join_and_prunes_columns(plan):
    plan_text = plan(spread.sliding_highest_spread)
    assert "Join" not in plan_text and "Generate explode(points" not in plan_text
    assert re.findall(r"ReadSchema: struct<(.*)>", plan_text) == [
        "frame:bigint,match_id:string,trackable_object:bigint,x:double,y:double"
    ]


def test_deduplication_join_and_aggregation_share_one_positions_shuffle(plan):
    frame_shuffle_pattern = r"Exchange hashpartitioning\(match_id#\d+, frame#"
    # The second shuffle by frame comes from the frame table.
    assert (
        len(re.findall(frame_shuffle_pattern, plan(tactics.pressure_on_carrier))) == 2
    )


@pytest.mark.parametrize(
    "job",
    [
        spread.highest_spread_two_minutes,
        spread.spread_intensity_correlation,
        tactics.team_shape_by_frame,
        tactics.marking_pairs,
        tactics.space_control,
        tactics.player_groups_by_frame,
    ],
)
def test_per_frame_arrays_are_sent_to_python_workers_once(plan, job):
    assert plan(job).count("EvalPython") == 1


def test_skewed_frames_bypass_window_operators(plan, monkeypatch):
    monkeypatch.setattr("pitchtrace.tracking.positions.CROWD_ROWS", 15)

    def load_positions(spark, folder):
        return frame_positions(
            filter_identified_people(Store(spark, folder).detections)
        )

    for job in (load_positions, tactics.pressure_on_carrier):
        lines = plan(job).splitlines()
        window_indices = [
            index for index, line in enumerate(lines) if "- Window [" in line
        ]
        assert window_indices
        for index in window_indices:
            # An anti join must remove the skewed frames upstream of each window.
            upstream_node = next(
                line for line in lines[index:] if re.search("Join|Union|Scan", line)
            )
            assert "LeftAnti" in upstream_node


def test_large_frame_table_is_semi_joined_to_peak_frames_before_aggregation(
    plan, monkeypatch
):
    monkeypatch.setattr("pitchtrace.operators.joins.BROADCAST_ROWS", 5000)
    for job in (intensity.most_intense_five_minutes, spread.highest_spread_two_minutes):
        assert re.search(r"partial_min\(timestamp.*LeftSemi", plan(job), re.DOTALL)


def test_bundled_sql_runs_through_public_api_in_new_session(spark, awkward):
    assert not views.run_sql(
        spark.newSession(), awkward, views.build_spread_query()
    ).isEmpty()


def test_lineups_are_broadcast_only_within_row_limit(plan, monkeypatch):
    assert "Broadcast" in plan(tactics.marking_pairs)
    monkeypatch.setattr("pitchtrace.operators.joins.BROADCAST_ROWS", 10)
    assert "Broadcast" not in plan(tactics.marking_pairs)


def test_intermediate_results_are_staged_in_shared_folder(spark):
    staged_df = stage(spark.range(3), "numbers")
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )
    assert staged_df.count() == 3
