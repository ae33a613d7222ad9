"""Test the intensity and spread jobs and their components on hand-checkable examples."""

import pytest
from pyspark.sql import functions as F

from pitchtrace.functions import clock
from pitchtrace.plans import intensity, spread
from tests.builders import detection_row, frame_row, write_tables
from tests.compare import to_sorted_rows

# Step distances are null, 5, 0, 0 and 5 metres.
WALK = [(0, 0), (3, 4), (3, 4), (3, 4), (6, 8)]
# Pairwise distances are 5, 8 and 5 metres.
TRIANGLE = {1: (0, 0), 2: (3, 4), 3: (0, 8)}


def walk(every: int, who: int | None = 1) -> list[dict]:
    return [detection_row(step * every, who, x, y) for step, (x, y) in enumerate(WALK)]


def triangle_detections(frame: int) -> list[dict]:
    return [
        detection_row(frame, object_id, x, y) for object_id, (x, y) in TRIANGLE.items()
    ]


def test_step_distance_spans_any_frame_gap_and_excludes_ball(spark, tmp_path):
    rows = [*walk(every=50_000), detection_row(1, 1, 99, 99, z=0.0)]
    result_df = intensity.step_distance(
        spark, write_tables(tmp_path, trackable_object=rows)
    )
    assert [step for _, step in to_sorted_rows(result_df, "frame", "distance")] == [
        None,
        5,
        0,
        0,
        5,
    ]


def test_rolling_window_includes_both_bounds_and_step_into_first_frame(spark, tmp_path):
    folder = write_tables(tmp_path, trackable_object=walk(every=1000))
    windows = to_sorted_rows(
        intensity.rolling_distance(spark, folder), "frame", "window_distance"
    )
    assert windows == [(0, 5), (1000, 10), (2000, 5), (3000, 5), (4000, 5)]


def test_most_intense_window_reports_frame_range_and_whole_second_timestamps(
    spark, tmp_path
):
    frames = [
        frame_row(1000, timestamp=text) for text in ("23:58:00.56", "0:00:01.00", None)
    ]
    rows = [*walk(every=1000), detection_row(0, 2, 0, 0)]
    folder = write_tables(tmp_path, trackable_object=rows, timeframe=frames)
    assert to_sorted_rows(intensity.most_intense_five_minutes(spark, folder)) == [
        ("1", 1, 1000, "23:58:00.00", 10, 4000, "00:03:00.00")
    ]


def test_intensity_report_keeps_all_tied_windows_and_is_sorted(spark, tmp_path):
    rows = [*walk(every=1500, who=7), *walk(every=1000, who=None)]
    folder = write_tables(tmp_path, trackable_object=rows)
    report_df = intensity.most_intense_five_minutes(spark, folder)
    window_starts = [(row.trackable_object, row.frame) for row in report_df.collect()]
    assert window_starts == [
        (None, 1000),
        (7, 0),
        (7, 1500),
        (7, 3000),
        (7, 4500),
        (7, 6000),
    ]


def test_pair_distance_includes_ball_and_excludes_unidentified_objects(spark, tmp_path):
    rows = [
        *triangle_detections(0)[:2],
        detection_row(0, 3, 0, 8, z=6.0),
        detection_row(0, None, 1, 1),
    ]
    pairs_df = spread.pair_distance(
        spark, write_tables(tmp_path, trackable_object=rows)
    )
    assert to_sorted_rows(pairs_df, "object_a", "object_b", "distance") == [
        (1, 2, 5),
        (1, 3, 8),
        (2, 3, 5),
    ]


def test_highest_spread_breaks_ties_by_earliest_window(spark, tmp_path):
    rows = [
        row
        for frame in (1199, 1201, 2399, 2400, 2401)
        for row in triangle_detections(frame)
    ]
    folder = write_tables(
        tmp_path,
        trackable_object=[*rows, detection_row(1200, 1, 0, 0)],
        timeframe=[frame_row(1201, timestamp="00:12:34.56")],
    )
    assert to_sorted_rows(spread.highest_spread_two_minutes(spark, folder)) == [
        ("1", 1, 36, 1201, 2399, "00:12:34.56", "00:14:34.56")
    ]
    assert to_sorted_rows(spread.sliding_highest_spread(spark, folder)) == [
        ("1", 1201, 2400, 3, 54)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("00:12:34.56", ("00:12:34.00", "00:14:34.56", 754_560)),
        ("23:59:00.05", ("23:59:00.00", "00:01:00.05", 86_340_050)),
        *(
            (malformed, (None, None, None))
            for malformed in (
                "0:12:34.50",
                "00:12:34",
                "24:00:00.00",
                "00:12:34.56\n",
                None,
            )
        ),
    ],
)
def test_clock_arithmetic(spark, text, expected):
    time_col = F.lit(text).cast("string")
    result_cols = (
        clock.truncate_to_seconds(time_col),
        clock.add_seconds(time_col, 120),
        clock.to_milliseconds(time_col),
    )
    assert tuple(spark.range(1).select(*result_cols).first()) == expected
