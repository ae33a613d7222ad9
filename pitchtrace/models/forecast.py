"""Forecast each tracked person's position one second ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import cell, length
from pitchtrace.models.features import fit_least_squares, weighted_sum
from pitchtrace.operators.hot_keys import HotKeys
from pitchtrace.operators.joins import join_lookup
from pitchtrace.operators.timeline import Timeline
from pitchtrace.sources.store import Store
from pitchtrace.tracking.frames import get_frame_periods
from pitchtrace.tracking.movement import MAX_RUNNING_KMH
from pitchtrace.tracking.positions import (
    filter_identified_people,
    long_series,
    get_series_positions,
)
from pitchtrace.units import FPS, METRES_PER_FRAME_TO_KMH, OBJECT_KEY
from pitchtrace.workspace import stage

HORIZON_FRAMES = FPS

# Each feature is the mean velocity over one of these lags, counted in observed positions.
_LOOK_BACKS = (1, 2, 5, 10)
_LAG_FRAMES = ("x", "y")
# Period membership is looked up in bitmaps that hold this many frames per row.
_FRAMES_PER_BUCKET = 64
_MAX_METRES_PER_FRAME = MAX_RUNNING_KMH / METRES_PER_FRAME_TO_KMH


def forecast_player_position(spark: SparkSession, folder: str) -> DataFrame:
    """Train a motion model on first halves and forecast positions in second halves.

    A forecast requires that the person was also detected one second earlier. The model is a linear
    combination of recent velocities, with the same weights for both axes. ``actual_x`` and
    ``actual_y`` hold the ground truth.
    """
    store = Store(spark, folder)
    detections = filter_identified_people(store.detections)
    bitmaps = stage(_build_period_bitmaps(store), "period-stretches")
    hot_series = long_series(detections)
    weights = _fit_velocity_weights(
        _build_forecast_cases(
            _filter_to_padded_period(detections, bitmaps, 1).filter("in_period"),
            hot_series,
        )
    )
    return _build_forecast_cases(
        _filter_to_padded_period(detections, bitmaps, 2), hot_series
    ).select(
        *OBJECT_KEY,
        "frame",
        *(
            (F.col(a) + weighted_sum(_velocity_column_names(a), weights)).alias(
                f"forecast_{a}"
            )
            for a in _LAG_FRAMES
        ),
        *(F.col("later")[axis].alias(f"actual_{axis}") for axis in _LAG_FRAMES),
    )


def _velocity_column_names(axis: str) -> list[str]:
    return [f"velocity_{axis}_{lag}" for lag in _LOOK_BACKS]


def _build_period_bitmaps(store: Store) -> DataFrame:
    """Encode each period's frames as ``bits`` per bucket, padded by one bucket on each side."""
    bucket = cell("frame", _FRAMES_PER_BUCKET)
    bit = F.when(F.col("stretch") == bucket, _frame_bit()).otherwise(0)
    padded = get_frame_periods(store.timeframe).withColumn(
        "stretch", F.explode(F.sequence(bucket - 1, bucket + 1))
    )
    return padded.groupBy("match_id", "period", "stretch").agg(
        F.bit_or(bit).alias("bits")
    )


def _filter_to_padded_period(
    detections: DataFrame, bitmaps: DataFrame, period: int
) -> DataFrame:
    """Keep detections ``in_period`` or in its padding, so that each half is shuffled only once."""
    period_bitmaps = bitmaps.filter(F.col("period") == period)
    bucketed = detections.withColumn("stretch", cell("frame", _FRAMES_PER_BUCKET))
    joined = join_lookup(
        bucketed, period_bitmaps, ["match_id", "stretch"], no_larger_than=bitmaps
    )
    in_period = F.col("bits").bitwiseAND(_frame_bit()) != 0
    return joined.select(*detections.columns, in_period.alias("in_period"))


def _frame_bit() -> Column:
    return F.expr(f"shiftleft(1L, int(pmod(frame, {_FRAMES_PER_BUCKET})))")


def _build_forecast_cases(detections: DataFrame, hot_series: HotKeys) -> DataFrame:
    """Return ``in_period`` positions with velocity features and any position a second ``later``."""
    timeline = Timeline(OBJECT_KEY, behind=HORIZON_FRAMES, ahead=HORIZON_FRAMES)
    columns = {
        "later": timeline.value_at("place", HORIZON_FRAMES),
        "seen_before": timeline.value_at("frame", -HORIZON_FRAMES).isNotNull(),
    }
    for lag in _LOOK_BACKS:
        dx, dy, frame_gap = (
            F.col(name) - F.lag(name, lag).over(timeline.window())
            for name in (*_LAG_FRAMES, "frame")
        )
        # Exclude tracking jumps, which do not reflect the person's real movement.
        is_valid = (frame_gap <= HORIZON_FRAMES) & (
            length(dx, dy) <= frame_gap * _MAX_METRES_PER_FRAME
        )
        for axis, displacement in zip(_LAG_FRAMES, (dx, dy)):
            columns[f"velocity_{axis}_{lag}"] = F.when(
                is_valid, displacement / frame_gap
            )

    positions = get_series_positions(detections, timeline, hot_series)
    blocks = positions.withColumn("place", F.struct(*_LAG_FRAMES)).withColumns(columns)
    cases = timeline.trim(blocks).filter("in_period AND seen_before")
    # Impute an invalid velocity with the valid one that has the longest lag.
    imputed_velocities = (
        F.coalesce(name, *reversed(_velocity_column_names(axis)), F.lit(0.0))
        .cast("float")
        .alias(name)
        for axis in _LAG_FRAMES
        for name in _velocity_column_names(axis)
    )
    return cases.select(
        *OBJECT_KEY, "frame", *_LAG_FRAMES, "later", *imputed_velocities
    )


def _fit_velocity_weights(cases: DataFrame) -> list[float]:
    displacements = {axis: F.col("later")[axis] - F.col(axis) for axis in _LAG_FRAMES}
    valid_cases = cases.filter(
        length(*displacements.values()) <= HORIZON_FRAMES * _MAX_METRES_PER_FRAME
    )
    features = [f"velocity_{lag}" for lag in _LOOK_BACKS]
    values = (
        column
        for axis in _LAG_FRAMES
        for column in (*_velocity_column_names(axis), displacements[axis])
    )
    per_axis = valid_cases.select(
        F.stack(F.lit(len(_LAG_FRAMES)), *values).alias(*features, "move")
    )
    return fit_least_squares(per_axis, features, "move")
