"""Position cleaning jobs: gap interpolation, resampling, smoothing and track stitching."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import cell
from pitchtrace.functions.smoothing import MEMORY_FRAMES, alpha_beta_filter
from pitchtrace.operators.graphs import roots
from pitchtrace.operators.nearby import find_nearest_within
from pitchtrace.operators.timeline import Timeline
from pitchtrace.sources.store import Store
from pitchtrace.tracking.positions import (
    crowded_frames,
    filter_identified_people,
    filter_people,
    filter_identified,
    get_series_positions,
)
from pitchtrace.units import FPS, OBJECT_KEY, TRACK_KEY
from pitchtrace.workspace import stage

# A track may continue another if it starts within this many frames and metres of the other's end.
STITCH_FRAMES = 10
STITCH_METRES = 3.0

_SMOOTHED_SCHEMA = (
    "match_id string, trackable_object bigint, block bigint, frame bigint,"
    " smooth_x double, smooth_y double, velocity_x double, velocity_y double"
)


def fill_short_gaps(
    spark: SparkSession, folder: str, output: str | None = None, max_gap: int = FPS
) -> DataFrame:
    """Write people's positions, linearly interpolating between those up to ``max_gap`` apart."""
    timeline = Timeline(OBJECT_KEY, behind=max_gap)
    positions = get_series_positions(
        filter_identified_people(Store(spark, folder).detections), timeline
    )
    lagged = timeline.trim(
        positions.withColumns(
            {
                f"from_{name}": F.lag(name).over(timeline.window())
                for name in ("frame", "x", "y")
            }
        )
    )
    frame, output_frame = F.col("frame"), F.col("at")
    gap = frame - F.col("from_frame")
    first_frame = F.when(gap <= max_gap, F.col("from_frame") + 1).otherwise(frame)

    def interpolate(axis: str) -> Column:
        start, end = F.col(f"from_{axis}"), F.col(axis)
        interpolated = (
            start + (end - start) * (output_frame - F.col("from_frame")) / gap
        )
        return F.when(output_frame < frame, interpolated).otherwise(end).alias(axis)

    filled = lagged.withColumn("at", F.explode(F.sequence(first_frame, frame))).select(
        *OBJECT_KEY,
        output_frame.alias("frame"),
        interpolate("x"),
        interpolate("y"),
        (output_frame < frame).alias("filled"),
    )
    return Store.for_output(spark, output, "filled").write("filled_positions", filled)


def resample_per_second(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the mean position per identified object and second of video, including the ball."""
    samples = get_series_positions(
        filter_identified(Store(spark, folder).detections), Timeline(OBJECT_KEY)
    )
    resampled = samples.groupBy(
        *OBJECT_KEY, cell("frame", FPS).alias("video_second")
    ).agg(
        F.count("*").alias("samples"),
        *(F.avg(axis).alias(axis) for axis in ("x", "y", "z")),
    )
    return Store.for_output(spark, output, "resampled").write(
        "positions_per_second", resampled
    )


def filter_track_noise(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth each person's path and estimate velocity in m/s with a causal alpha-beta filter.

    The filter has a short memory, so each block of a long run needs only a short warm-up to match
    the result of filtering the entire run in one pass.
    """
    timeline = Timeline(OBJECT_KEY, behind=MEMORY_FRAMES)
    positions = get_series_positions(
        filter_identified_people(Store(spark, folder).detections), timeline
    )
    is_consecutive = (
        F.lag("frame").over(timeline.window()).eqNullSafe(F.col("frame") - 1)
    )
    runs = positions.withColumn("continues", is_consecutive)
    ordered = runs.sortWithinPartitions(*OBJECT_KEY, "block", "frame")
    return timeline.trim(ordered.mapInArrow(_smooth, _SMOOTHED_SCHEMA)).drop("block")


def stitch_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Stitch fragmented tracks into single-person chains by matching their end and start points.

    Two tracks are linked if they are mutual nearest neighbours among eligible tracks. Every track
    is returned with its chain's first track as ``chain_id``, its 1-based position in the chain as
    ``place``, and the ``chain_length``.
    """
    latest_first = F.struct((-F.col("frame")).alias("earliness"), "frame", "x", "y")
    tracks = (
        filter_people(Store(spark, folder).detections)
        .groupBy(*TRACK_KEY)
        .agg(
            F.min(F.struct("frame", "x", "y")).alias("start"),
            F.min(latest_first).dropFields("earliness").alias("end"),
        )
    )
    tracks = stage(tracks, "tracks")
    track_roots = roots(_find_mutual_links(tracks), ["match_id"]).withColumnRenamed(
        "node", "track_id"
    )
    lengths = track_roots.groupBy("match_id", F.col("root").alias("chain_id")).agg(
        (F.count("*") + 1).alias("chain_length")
    )
    chains = tracks.join(track_roots, list(TRACK_KEY), "left").select(
        *TRACK_KEY,
        F.coalesce("root", "track_id").alias("chain_id"),
        (F.coalesce("depth", F.lit(0)) + 1).alias("place"),
    )
    with_lengths = chains.join(lengths, ["match_id", "chain_id"], "left").fillna(
        1, "chain_length"
    )
    return with_lengths.select(*chains.columns, "chain_length")


def _smooth(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smooth sorted runs, using the tail of each batch to warm up the filter for the next."""
    buffer = np.empty((0, 3))
    for batch in batches:
        batch_rows = np.column_stack([batch["continues"], batch["x"], batch["y"]])
        buffer = np.vstack([buffer[-MEMORY_FRAMES:], batch_rows])
        estimates = np.hstack(alpha_beta_filter(buffer[:, 0] > 0, buffer[:, 1:]))[
            -len(batch) :
        ]
        smoothed = batch.select([*OBJECT_KEY, "block", "frame"])
        output_cols = "smooth_x", "smooth_y", "velocity_x", "velocity_y"
        for name, values in zip(output_cols, estimates.T, strict=True):
            smoothed = smoothed.append_column(name, pa.array(values))
        yield smoothed


def _find_mutual_links(tracks: DataFrame) -> DataFrame:
    """Return mutual nearest-neighbour edges from each track (``node``) to its ``parent``."""
    hot_frames = crowded_frames(
        tracks.select("match_id", F.inline(F.array("start", "end")))
    )

    def get_endpoints(endpoint_col: str, id_col: str) -> DataFrame:
        """Deduplicate identical start or end points, keeping the lowest track ID."""
        deduplicated = tracks.groupBy("match_id", endpoint_col).agg(
            F.min("track_id").alias(id_col)
        )
        return deduplicated.select("match_id", id_col, f"{endpoint_col}.*")

    def find_nearest(
        query_col: str, target_col: str, frame_offsets: tuple[int, int]
    ) -> DataFrame:
        queries = get_endpoints(query_col, "seeker")
        targets = get_endpoints(target_col, "target")
        return find_nearest_within(
            queries, targets, frame_offsets, STITCH_METRES, hot_frames
        )

    successors = find_nearest("end", "start", (1, STITCH_FRAMES)).toDF(
        "match_id", "parent", "node"
    )
    predecessors = find_nearest("start", "end", (-STITCH_FRAMES, -1)).toDF(
        "match_id", "node", "parent"
    )
    return successors.join(predecessors, successors.columns, "semi")
