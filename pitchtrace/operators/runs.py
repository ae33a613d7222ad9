"""Find maximal runs of nearby frames (gaps and islands) in series of any length.

Runs are first detected and aggregated within blocks of frames. Only the segments at a block's
boundaries, at most two per block, are then merged with segments from other blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchtrace.operators.timeline import Timeline


def find_run_segments(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, max_gap: int = 1
) -> DataFrame:
    """Return run segments. Group them by ``keys`` and ``first_frame`` to get complete runs.

    Frames at most ``max_gap`` apart belong to the same run. ``first_frame`` is the start of the
    whole run; ``last_frame`` and the ``aggregates`` cover only the segment.
    """
    return merge_run_segments(
        find_block_segments(df, keys, *aggregates, max_gap=max_gap), keys, max_gap
    )


def find_block_segments(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, max_gap: int = 1
) -> DataFrame:
    """Find the runs in each ``block``, with ``first_frame``, ``last_frame`` and ``aggregates``."""
    timeline = Timeline(keys)
    labelled = _with_run_start(
        timeline.cut(df), timeline.window(), "frame", "frame", max_gap
    )
    return labelled.groupBy(*keys, "block", "first_frame").agg(
        F.max("frame").alias("last_frame"), *aggregates
    )


def merge_run_segments(
    segments: DataFrame, keys: Sequence[str], max_gap: int = 1
) -> DataFrame:
    """Label each segment from ``find_block_segments`` with the ``first_frame`` of its whole run."""
    near_block_start = Timeline(keys, axis="first_frame").block_at(-max_gap) < F.col(
        "block"
    )
    near_block_end = Timeline(keys, axis="last_frame").block_at(max_gap) > F.col(
        "block"
    )
    # A series' boundary segments share one partition (null lane); the rest partition by block.
    with_lane = segments.withColumn(
        "lane", F.when(~(near_block_start | near_block_end), F.col("block"))
    )
    window = Window.partitionBy(*keys, "lane").orderBy("first_frame")
    return _with_run_start(
        with_lane, window, "first_frame", "last_frame", max_gap
    ).drop("block", "lane")


def _with_run_start(
    df: DataFrame, window: WindowSpec, start_col: str, end_col: str, max_gap: int
) -> DataFrame:
    continues_run = F.col(start_col) - F.lag(end_col).over(window) <= max_gap
    with_starts = df.withColumn(
        "opens_at", F.when(continues_run, None).otherwise(F.col(start_col))
    )
    return with_starts.withColumn("first_frame", F.max("opens_at").over(window)).drop(
        "opens_at"
    )
