"""Predict the side in possession from player distances to the ball."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import length
from pitchtrace.models.features import feature_vector, weighted_sum
from pitchtrace.operators.joins import join_lookup
from pitchtrace.operators.timeline import Timeline
from pitchtrace.sources.store import Store
from pitchtrace.tracking.frames import AWAY_GROUP, HOME_GROUP, get_frame_states
from pitchtrace.tracking.lineups import build_rosters
from pitchtrace.tracking.positions import (
    get_ball_positions,
    crowded_frames,
    filter_people,
)
from pitchtrace.units import FPS, FRAME_KEY, OBJECT_KEY
from pitchtrace.workspace import stage

CONTEXT_FRAMES = 3 * FPS
TOUCH_METRES = 1.5
# Cap on a side's distance to the ball, also used when none of its players is detected.
FAR_METRES = 20.0

_FEATURES = ["edge", "edge_before", "edge_after", "last_touch"]


def predict_possession_side(spark: SparkSession, folder: str) -> DataFrame:
    """Train on first halves and predict the side in possession for all other frames.

    Only frames with the ball and at least one person are included. The feed's ``possession_group``
    is the training label and is returned only for comparison.
    """
    store = Store(spark, folder)
    frames = _features(store).join(
        get_frame_states(store.timeframe), list(FRAME_KEY), "left"
    )
    frames = stage(frames.drop("carrier"), "possession-features")

    group = F.col("possession_group")
    is_first_half = F.col("period").eqNullSafe(1)
    training = frames.filter(is_first_half & group.isin(HOME_GROUP, AWAY_GROUP)).select(
        feature_vector(_FEATURES), (group == HOME_GROUP).cast("double").alias("label")
    )
    weights = [0.0] * len(_FEATURES)
    if not training.isEmpty():
        # Swapping the sides negates every feature, so no intercept is needed.
        regression = LogisticRegression(fitIntercept=False, regParam=0.01, tol=1e-4)
        weights = regression.fit(training).coefficients.toArray()

    probability = 1 / (1 + F.exp(-weighted_sum(_FEATURES, weights)))
    return frames.filter(~is_first_half).select(
        *FRAME_KEY,
        "possession_group",
        probability.alias("home_probability"),
        F.when(probability >= 0.5, HOME_GROUP)
        .otherwise(AWAY_GROUP)
        .alias("predicted_group"),
    )


def _features(store: Store) -> DataFrame:
    """Build current, trailing and leading features for home versus away distance to the ball."""
    ball_positions = get_ball_positions(store.detections).select(
        *FRAME_KEY, F.struct("x", "y").alias("ball")
    )
    detections = filter_people(store.detections)
    sides = build_rosters(store).select(*OBJECT_KEY, "side")
    players = join_lookup(
        detections, sides, OBJECT_KEY, "left", no_larger_than=store.players
    )
    ball_distance = length(F.col("x") - F.col("ball.x"), F.col("y") - F.col("ball.y"))
    home_distance, away_distance = (
        F.least(F.min(F.when(F.col("side") == side, ball_distance)), F.lit(FAR_METRES))
        for side in (1, -1)
    )
    touch_side = F.when(
        F.least(home_distance, away_distance) <= TOUCH_METRES,
        F.signum(away_distance - home_distance),
    )
    frames = (
        crowded_frames(detections)
        .join(players, ball_positions, "inner", spread_by="track_id")
        .groupBy(*FRAME_KEY)
        .agg(
            F.log((away_distance + 1) / (home_distance + 1)).alias("edge"),
            touch_side.alias("touch"),
        )
    )

    timeline = Timeline(["match_id"], behind=CONTEXT_FRAMES, ahead=CONTEXT_FRAMES)
    trailing_window = timeline.window().rangeBetween(-CONTEXT_FRAMES, 0)
    window_features = {
        "edge_before": timeline.mean_between("edge", -CONTEXT_FRAMES, 0),
        "edge_after": timeline.mean_between("edge", 0, CONTEXT_FRAMES),
        "last_touch": F.coalesce(
            F.last("touch", ignorenulls=True).over(trailing_window), F.lit(0.0)
        ),
    }
    return timeline.trim(timeline.cut(frames).withColumns(window_features)).select(
        *FRAME_KEY, *_FEATURES
    )
