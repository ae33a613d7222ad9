"""Classify player roles from positional features."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.models.features import SEED, feature_vector
from pitchtrace.sources.store import Store
from pitchtrace.tracking.frames import get_frame_periods
from pitchtrace.tracking.lineups import (
    attack_direction,
    get_lineup_objects,
    build_rosters,
    team_positions,
)
from pitchtrace.tracking.positions import crowded_frames, filter_identified_people
from pitchtrace.units import FRAME_KEY, OBJECT_KEY
from pitchtrace.workspace import run_concurrently, stage

MIN_POSITIONS = 50
FOLDS = 3


def predict_player_role(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each listed player's role in a match and return it with their line-up ``role``.

    Matches are split into folds, and each fold is scored by a random forest trained on the others.
    This prevents label leakage within a match, so a prediction that differs from the line-up
    suggests a player used out of position.
    """
    examples = stage(_build_examples(Store(spark, folder)), "role-examples")
    labelled = examples.dropna(subset="role")
    fold = _assign_fold(*labelled.agg(F.min("match_id"), F.max("match_id")).first())
    fold_jobs = [
        partial(
            _predict,
            labelled.filter(fold != held_out),
            examples.filter(fold == held_out),
        )
        for held_out in range(FOLDS)
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, fold_jobs))


def _assign_fold(first_labelled: str | None, last_labelled: str | None) -> Column:
    """Assign matches to folds, separating two labelled matches so every fold has training data."""
    match_id = F.col("match_id")
    default_fold = (
        F.pmod(F.xxhash64(match_id), F.lit(FOLDS))
        if first_labelled != last_labelled
        else 1
    )
    return (
        F.when(match_id == first_labelled, 0)
        .when(match_id == last_labelled, 1)
        .otherwise(default_fold)
    )


def _predict(training: DataFrame, unseen: DataFrame) -> DataFrame:
    predicted_role = F.lit(None).cast("string")
    if not training.isEmpty():
        indexer = StringIndexer(
            inputCol="role", outputCol="label", stringOrderType="alphabetAsc"
        )
        forest = RandomForestClassifier(numTrees=30, maxDepth=7, seed=SEED)
        indexer_model, forest_model = (
            Pipeline(stages=[indexer, forest]).fit(training).stages
        )
        unseen = forest_model.transform(unseen)
        predicted_role = F.lit(indexer_model.labels)[F.col("prediction").cast("int")]
    return unseen.select(*OBJECT_KEY, "role", predicted_role.alias("predicted_role"))


def _build_examples(store: Store) -> DataFrame:
    """Return ``role`` and ``features`` for each line-up object with enough observed positions."""
    roster = build_rosters(store).select(*OBJECT_KEY, "team_id", "directions")
    frame_features = _position_features()
    hot_frames = crowded_frames(filter_identified_people(store.detections))
    periods = get_frame_periods(store.timeframe)
    positions = team_positions(store, hot_frames, roster).join(
        periods, list(FRAME_KEY), "left"
    )
    with_features = hot_frames.with_aggregates(
        positions.withColumn("depth", F.col("x") * attack_direction()),
        [*FRAME_KEY, "team_id"],
        "trackable_object",
        team_depth=F.avg("depth"),
        last_depth=F.min("depth"),
        first_depth=F.max("depth"),
        team_y=F.avg("y"),
    ).withColumns(frame_features)

    means = {name: F.avg(name) for name in frame_features}
    stddevs = [F.stddev_pop("depth"), F.stddev_pop("breadth")]
    # Use the absolute flank offset because roles do not distinguish left from right.
    features = [*(means | {"flank": F.abs(means["flank"])}).values(), *stddevs]
    return (
        with_features.groupBy(*OBJECT_KEY)
        .agg(
            F.count("*").alias("positions"),
            feature_vector([F.coalesce(feature, F.lit(0.0)) for feature in features]),
        )
        .filter(F.col("positions") >= MIN_POSITIONS)
        .join(
            get_lineup_objects(store.players).select(*OBJECT_KEY, "role"),
            list(OBJECT_KEY),
        )
    )


def _position_features() -> dict[str, Column]:
    """Return per-frame position features relative to the pitch and to visible team-mates."""
    x = F.col("x")
    y = F.col("y")
    depth = F.col("depth")
    direction = attack_direction()
    return {
        "depth": depth,
        "breadth": F.abs(y),
        "from_halfway": F.abs(x),
        "direction_known": direction.isNotNull().cast("double"),
        "ahead_of_team": depth - F.col("team_depth"),
        "ahead_of_last": depth - F.col("last_depth"),
        "behind_first": F.col("first_depth") - depth,
        "flank": (y - F.col("team_y")) * direction,
    }
