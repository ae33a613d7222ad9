"""Cluster player-match profiles into running styles by share of time in each speed zone."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.models.features import SEED, feature_vector
from pitchtrace.sources.store import Store
from pitchtrace.tracking.movement import speed_zone, steps
from pitchtrace.units import OBJECT_KEY
from pitchtrace.workspace import stage

MIN_STEPS = 100

_SHARE_ZONES = {
    "walk_share": ["walk"],
    "jog_share": ["jog"],
    "run_share": ["run"],
    "fast_share": ["high_speed", "sprint"],
}


def cluster_running_profiles(
    spark: SparkSession, folder: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster player-match profiles with at least 100 steps by k-means on speed zone shares."""
    zone = speed_zone(F.col("kmh"))
    step_count = F.count("*")
    shares = [
        (F.count_if(zone.isin(z)) / step_count).alias(name)
        for name, z in _SHARE_ZONES.items()
    ]
    profiles = (
        steps(Store(spark, folder).detections)
        .groupBy(*OBJECT_KEY)
        .agg(step_count.alias("steps"), *shares)
        .filter(F.col("steps") >= MIN_STEPS)
        .drop("steps")
    )
    profiles = stage(profiles, "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    with_features = profiles.select("*", feature_vector(list(_SHARE_ZONES)))
    model = KMeans(k=num_clusters, predictionCol="cluster", maxIter=100, seed=SEED).fit(
        with_features
    )
    return model.transform(with_features).drop("features")
