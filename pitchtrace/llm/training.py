"""Data-parallel training of a linear model by averaging the weights fitted on each shard."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace.workspace import stage


def fit_and_average_shards(
    examples: DataFrame,
    fit: Callable[[pa.Table], np.ndarray],
    num_weights: int,
    shard_bytes: int,
) -> np.ndarray:
    """Run ``fit`` on shards of about ``shard_bytes`` of ``text`` and average the learned weights.

    A row hash determines shard assignment and the order within each shard, so results are
    reproducible on any cluster. Returns ``num_weights`` weights, all zero if the input is empty.
    """
    examples = stage(
        examples.withColumn("draw", F.xxhash64(*examples.columns)), "examples"
    )
    text_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(text_bytes / shard_bytes)

    def fit_shard(shard: pa.Table) -> pa.Table:
        # The last entry holds the example count, which is the shard's weight in the average.
        weights = np.append(fit(shard.sort_by("draw")), 1.0) * len(shard)
        nonzero_indices = np.flatnonzero(weights)
        return pa.table({"index": nonzero_indices, "weight": weights[nonzero_indices]})

    weight_sums = (
        examples.withColumn("shard", F.pmod("draw", F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "index long, weight double")
        .groupBy("index")
        .agg(
            F.sum(F.col("weight").cast("decimal(28,9)")).cast("double").alias("weight")
        )
        .toArrow()
    )
    weights = np.zeros(num_weights + 1)
    weights[weight_sums["index"].to_numpy()] = weight_sums["weight"].to_numpy()
    return weights[:-1] / max(weights[-1], 1)
