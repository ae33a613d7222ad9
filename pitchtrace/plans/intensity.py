"""Rolling distance and peak running intensity for each tracked person.

The first jobs measure path length between consecutive raw detections. The later ones use steps,
which exclude gaps and tracking jumps; see ``paths`` and ``movement`` in ``tracking``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.functions import clock
from pitchtrace.operators.joins import join_lookup_null_safe
from pitchtrace.operators.peaks import (
    NonOverlappingPeaks,
    TiedPeaks,
    filter_peak_candidates,
    find_earliest_peak,
)
from pitchtrace.sources.store import Store
from pitchtrace.tracking.frames import get_frame_timestamps, join_frame_attributes
from pitchtrace.tracking.movement import (
    DISTANCE_TOLERANCE,
    compute_padded_steps,
    build_step_timeline,
    step_windows,
)
from pitchtrace.tracking.paths import (
    long_path_distances,
    compute_long_path_windows,
    short_path_distances,
    compute_short_path_windows,
)
from pitchtrace.tracking.positions import (
    crowded_frames,
    filter_identified_people,
    long_series,
    filter_people,
)
from pitchtrace.units import (
    FIVE_MINUTES,
    FPS,
    FRAME_KEY,
    METRES_PER_FRAME_TO_KMH,
    MINUTE,
    OBJECT_KEY,
)


def most_intense_five_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five minutes in which each person covered the most ground in each match."""
    store = Store(spark, folder)
    return find_most_intense_windows(store.detections, store.timeframe, seconds=300)


def find_most_intense_windows(
    detections: DataFrame, timeframe: DataFrame, seconds: int
) -> DataFrame:
    """Return each person's peak-distance windows of the given length, with frames and timestamps.

    A window may start at any frame in which the person was detected. All ties are returned.
    """
    window_frames = seconds * FPS
    people = filter_people(detections)
    peak_finder = TiedPeaks(OBJECT_KEY, "window_distance", DISTANCE_TOLERANCE)
    peaks = long_series(people).route(
        people,
        calm=lambda short_df: peak_finder.in_place(
            compute_short_path_windows(short_df, window_frames)
        ),
        hot=lambda long_df: peak_finder.in_passes(
            compute_long_path_windows(long_df, window_frames)
        ),
    )
    return (
        join_frame_attributes(peaks, timeframe, _clocks_in_seconds)
        .select(
            *OBJECT_KEY,
            "frame",
            "timestamp",
            F.col("best").alias("max_distance"),
            (F.col("frame") + window_frames).alias("final_frame"),
            clock.add_seconds(F.col("timestamp"), seconds).alias("final_timestamp"),
        )
        .orderBy(*OBJECT_KEY, "frame")
    )


def player_positions_with_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Add the match clock, truncated to whole seconds, to each person detection where available."""
    store = Store(spark, folder)
    people = filter_people(store.detections)
    clocks = _clocks_in_seconds(store.timeframe)
    with_clock = crowded_frames(people).join(
        people, clocks, "left", spread_by="track_id"
    )
    return with_clock.select(
        *FRAME_KEY, "track_id", "trackable_object", "x", "y", "timestamp"
    )


def step_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each detection's distance from the person's previous one, even across frame gaps."""
    people = filter_people(Store(spark, folder).detections)
    distances = long_series(people).route(
        people, short_path_distances, long_path_distances
    )
    return distances.select(*OBJECT_KEY, "frame", "track_id", "x", "y", "distance")


def rolling_distance(
    spark: SparkSession, folder: str, frames: int = FIVE_MINUTES
) -> DataFrame:
    """Compute path length in a forward window (default five minutes) for each person detection."""
    people = filter_people(Store(spark, folder).detections)
    join_keys = [*OBJECT_KEY, "frame"]
    columns = [*join_keys, "x", "y", "window_distance"]

    def join_window_distances(long_df: DataFrame) -> DataFrame:
        windows = compute_long_path_windows(long_df, frames)
        return join_lookup_null_safe(long_df, windows, join_keys, spread_by="x").select(
            *columns
        )

    return long_series(people).route(
        people,
        lambda short_df: compute_short_path_windows(short_df, frames).select(*columns),
        join_window_distances,
    )


def peak_demand_curve(
    spark: SparkSession, folder: str, minutes: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Return each person's peak distance and its start frame for each duration in ``minutes``."""
    timeline = build_step_timeline(ahead=max(minutes) * MINUTE)
    rolling_sums = {
        str(length): timeline.sum_between("distance", 0, length * MINUTE)
        for length in minutes
    }
    padded_steps = compute_padded_steps(Store(spark, folder).detections, timeline)
    windows = timeline.trim(padded_steps.withColumns(rolling_sums))
    candidates = filter_peak_candidates(
        windows, OBJECT_KEY, list(rolling_sums), DISTANCE_TOLERANCE
    ).unpivot([*OBJECT_KEY, "block", "frame"], list(rolling_sums), "minutes", "total")
    return find_earliest_peak(
        candidates, [*OBJECT_KEY, "minutes"], "total", DISTANCE_TOLERANCE
    ).select(
        *OBJECT_KEY,
        F.col("minutes").cast("int"),
        F.col("best").alias("peak_distance"),
        F.col("frame").alias("start_frame"),
    )


def post_peak_drop(
    spark: SparkSession, folder: str, frames: int = FIVE_MINUTES
) -> DataFrame:
    """Measure fatigue: compare each person's most intense five minutes with the next five.

    Speeds are averaged over observed steps only, so time off screen does not lower them.
    """
    window_bounds = {"peak": (0, frames), "next": (frames + 1, 2 * frames + 1)}
    timeline = build_step_timeline(ahead=2 * frames + 1)
    windows = compute_padded_steps(Store(spark, folder).detections, timeline).select(
        *OBJECT_KEY,
        "block",
        "frame",
        *(
            timeline.sum_between("distance", *window_bounds[w]).alias(f"{w}_distance")
            for w in window_bounds
        ),
        *(
            timeline.count_between("distance", *window_bounds[w]).alias(f"{w}_steps")
            for w in window_bounds
        ),
    )
    peaks = find_earliest_peak(
        timeline.trim(windows), OBJECT_KEY, "peak_distance", DISTANCE_TOLERANCE
    )
    speeds = (
        (F.col(f"{w}_distance") / F.col(f"{w}_steps") * METRES_PER_FRAME_TO_KMH).alias(
            f"{w}_kmh"
        )
        for w in window_bounds
    )
    return peaks.filter(F.col("next_steps") > 0).select(
        *OBJECT_KEY,
        F.col("frame").alias("peak_frame"),
        "peak_distance",
        "next_distance",
        *speeds,
    )


def top_intense_intervals(
    spark: SparkSession, folder: str, count: int = 3, frames: int = FIVE_MINUTES
) -> DataFrame:
    """Return each person's top ``count`` non-overlapping intervals by distance.

    Selection is greedy: each round takes the best remaining window and drops those overlapping it.
    """
    detections = Store(spark, folder).detections
    hot_keys = long_series(filter_identified_people(detections))
    peak_finder = NonOverlappingPeaks(
        OBJECT_KEY, "window_distance", DISTANCE_TOLERANCE, count, apart=frames
    )
    peaks = hot_keys.route(
        step_windows(detections, frames, hot_keys),
        peak_finder.in_place,
        peak_finder.in_passes,
    )
    return peaks.select(
        *OBJECT_KEY,
        "place",
        F.col("frame").alias("start_frame"),
        (F.col("frame") + frames).alias("final_frame"),
        F.col("window_distance").alias("distance"),
    )


def _clocks_in_seconds(timeframe: DataFrame) -> DataFrame:
    return get_frame_timestamps(timeframe).withColumn(
        "timestamp", clock.truncate_to_seconds(F.col("timestamp"))
    )
