"""Paths: distances between a person's consecutive detections, regardless of frame gaps.

All rows are included, even duplicates, and the unidentified rows of a match form a single path.
Crowd shots can add a very large number of rows to that path in a few frames, so each computation
has two variants: plain window functions for regular series, and a skew-safe variant for
``long_series`` in which no task processes an entire series, or even an entire frame of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import length
from pitchtrace.operators.hot_keys import counted_copies, expand_copies
from pitchtrace.operators.timeline import Timeline, with_previous_row
from pitchtrace.tracking.positions import DEDUP_ORDER
from pitchtrace.units import OBJECT_KEY
from pitchtrace.workspace import stage

_UNSPLIT_TIMELINE = Timeline(OBJECT_KEY)


def short_path_distances(rows: DataFrame) -> DataFrame:
    """Add the ``distance`` from the previous row, which is null for an object's first row."""
    dx, dy = (
        F.col(axis) - F.lag(axis).over(_UNSPLIT_TIMELINE.window(*DEDUP_ORDER))
        for axis in ("x", "y")
    )
    return (
        _UNSPLIT_TIMELINE.whole(rows)
        .withColumn("distance", length(dx, dy))
        .drop("block")
    )


def long_path_distances(rows: DataFrame) -> DataFrame:
    """Compute a skew-safe ``short_path_distances`` for series of any length."""
    distance = F.when(F.col("repeat"), 0.0).otherwise(F.col("distance"))
    return (
        expand_copies(_aggregate_frame_distances(rows))
        .withColumn("distance", distance)
        .drop("repeat")
    )


def compute_short_path_windows(rows: DataFrame, window_frames: int) -> DataFrame:
    """Add ``window_distance``, summed from each row's frame to ``window_frames`` later, inclusive.

    The sum is null if the window contains only the object's first row.
    """
    return _with_window_distance(
        _UNSPLIT_TIMELINE.whole(short_path_distances(rows)),
        _UNSPLIT_TIMELINE,
        window_frames,
    )


def compute_long_path_windows(rows: DataFrame, window_frames: int) -> DataFrame:
    """Compute and stage a skew-safe ``compute_short_path_windows``, with one row per frame."""
    frame_totals = (
        _aggregate_frame_distances(rows).groupBy(*OBJECT_KEY, "frame")
        # A deduplicated row also represents the zero distances between its duplicates.
        .agg(
            F.sum(F.coalesce("distance", F.when(F.col("copies") > 1, 0.0))).alias(
                "distance"
            )
        )
    )
    timeline = Timeline(OBJECT_KEY, ahead=window_frames)
    return stage(
        timeline.trim(
            _with_window_distance(timeline.cut(frame_totals), timeline, window_frames)
        ),
        "windows",
    )


def _aggregate_frame_distances(rows: DataFrame) -> DataFrame:
    deduplicated = counted_copies(rows)
    with_previous = with_previous_row(deduplicated, OBJECT_KEY, ["frame", *DEDUP_ORDER])
    dx, dy = (F.col(axis) - F.col(f"previous_{axis}") for axis in ("x", "y"))
    return with_previous.select(*deduplicated.columns, length(dx, dy).alias("distance"))


def _with_window_distance(
    blocks: DataFrame, timeline: Timeline, window_frames: int
) -> DataFrame:
    has_distance = F.sum("distance").over(timeline.up_to(window_frames)).isNotNull()
    total = F.when(has_distance, timeline.sum_between("distance", 0, window_frames))
    return blocks.withColumn("window_distance", total)
