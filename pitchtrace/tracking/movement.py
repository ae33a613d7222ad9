"""Steps: per-person movement between consecutive frames, excluding gaps and tracking jumps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import length
from pitchtrace.operators.hot_keys import HotKeys
from pitchtrace.operators.timeline import Timeline
from pitchtrace.tracking.positions import filter_identified_people, get_series_positions
from pitchtrace.units import FIVE_MINUTES, METRES_PER_FRAME_TO_KMH, OBJECT_KEY

# Maximum plausible running speed; faster steps are tracking errors.
MAX_RUNNING_KMH = 40
# Maximum plausible ball speed; faster movements are tracking jumps.
MAX_BALL_KMH = 160

# Speed zones with their lower bounds in km/h.
SPEED_ZONES = {"walk": 0, "jog": 7, "run": 15, "high_speed": 20, "sprint": 25}

# Absolute tolerance, in metres, for comparing running distances.
DISTANCE_TOLERANCE = 1e-6


def build_step_timeline(behind: int = 0, ahead: int = 0) -> Timeline:
    """Build a per-object timeline padded for the steps ``behind`` and ``ahead`` of each frame."""
    return Timeline(OBJECT_KEY, behind=behind + 1, ahead=ahead)


def with_distance_and_speed(blocks: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``distance`` and ``kmh`` since the previous frame, or nulls if that frame is missing."""
    window = timeline.window()
    dx, dy, elapsed = (
        F.col(name) - F.lag(name).over(window) for name in ("x", "y", "frame")
    )
    with_distance = blocks.withColumn("distance", F.when(elapsed == 1, length(dx, dy)))
    return with_distance.withColumn("kmh", F.col("distance") * METRES_PER_FRAME_TO_KMH)


def is_valid_step() -> Column:
    """Check whether a row from ``with_distance_and_speed`` has a plausible running speed."""
    return F.col("kmh") <= MAX_RUNNING_KMH


def compute_padded_steps(
    detections: DataFrame, timeline: Timeline, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute valid steps in padded ``build_step_timeline`` blocks, ready for further windowing."""
    positions = get_series_positions(
        filter_identified_people(detections), timeline, hot_keys
    )
    return with_distance_and_speed(positions, timeline).filter(is_valid_step())


def steps(detections: DataFrame) -> DataFrame:
    """Return each step's ``distance`` and ``kmh``, with one row per person and end frame."""
    timeline = build_step_timeline()
    return timeline.trim(compute_padded_steps(detections, timeline)).drop("block")


def step_windows(
    detections: DataFrame,
    window_frames: int = FIVE_MINUTES,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute ``window_distance`` from each step's frame to ``window_frames`` later, inclusive."""
    timeline = build_step_timeline(ahead=window_frames)
    windows = compute_padded_steps(detections, timeline, hot_keys).select(
        *OBJECT_KEY,
        "block",
        "frame",
        timeline.sum_between("distance", 0, window_frames).alias("window_distance"),
    )
    return timeline.trim(windows)


def speed_zone(kmh: Column) -> Column:
    """Return the name of the fastest zone whose lower bound is at most ``kmh``."""
    zones_desc = reversed(SPEED_ZONES.items())
    return F.coalesce(*(F.when(kmh >= bound, zone) for zone, bound in zones_desc))


def high_speed_distance() -> Column:
    """Return a step's distance if it is in the high-speed zone or above, otherwise 0."""
    return F.when(
        F.col("kmh") >= SPEED_ZONES["high_speed"], F.col("distance")
    ).otherwise(0.0)
