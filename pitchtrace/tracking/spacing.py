"""Spread: the sum of pairwise distances between identified objects in a frame, ball included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.operators.hot_keys import HotKeys
from pitchtrace.operators.pairs import aggregate_pair_distances
from pitchtrace.tracking.frames import window_id
from pitchtrace.tracking.positions import crowded_frames, filter_identified
from pitchtrace.units import FRAME_KEY, TWO_MINUTES

# Spreads are compared at millimetre precision.
SPREAD_DECIMALS = 3
SPREAD_TOLERANCE = 10.0**-SPREAD_DECIMALS


def to_labelled_points(detections: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert identified detections to the labelled points that the pair operators expect."""
    label = F.col("trackable_object").alias("label")
    return filter_identified(detections).select(
        *FRAME_KEY, label, "x", "y", *extra_columns
    )


def compute_frame_spreads(
    detections: DataFrame, hot_frames: HotKeys | None = None
) -> DataFrame:
    """Compute ``pairs`` and ``total_distance`` for each frame with at least two distinct objects.

    Rows are not deduplicated, so an object with several rows in a frame is paired once per row.
    """
    points = to_labelled_points(detections)
    return aggregate_pair_distances(
        points, FRAME_KEY, hot_frames or crowded_frames(points)
    )


def window_spreads(
    detections: DataFrame, window_frames: int = TWO_MINUTES
) -> DataFrame:
    """Sum frame spreads per tumbling window, and record its first and last frames with a pair."""
    return (
        compute_frame_spreads(detections)
        .groupBy("match_id", window_id(window_frames))
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum("total_distance").alias("total_distance"),
            F.min("frame").alias("initial_frame"),
            F.max("frame").alias("final_frame"),
        )
    )


def order_by_spread_desc() -> list[Column]:
    """Return the sort order for a match's windows: descending spread, then earliest window."""
    return [F.round("total_distance", SPREAD_DECIMALS).desc(), F.col("window_id").asc()]
