"""Feature and linear model helpers shared by the ML jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 7


def feature_vector(features: Sequence[str | Column]) -> Column:
    """Assemble non-null numeric columns into an MLlib ``features`` vector."""
    return array_to_vector(F.array(*features)).alias("features")


def weighted_sum(features: Sequence[str], weights: Iterable[float]) -> Column:
    """Score a linear model as a column expression, far cheaper per row than ``transform``."""
    return sum(
        F.col(name) * float(weight)
        for name, weight in zip(features, weights, strict=True)
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> list[float]:
    """Return least-squares weights fitted without an intercept, or zeros if ``df`` is empty.

    A single aggregation builds the normal equations, whose size depends only on the feature count.
    """
    cross_products = [
        F.array(
            *(F.sum(F.col(a).cast("double") * F.col(b)) for b in (*features, label))
        )
        for a in features
    ]
    equations = np.nan_to_num(
        np.array(df.agg(F.array(*cross_products)).first()[0], float)
    )
    return np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-9)[0].tolist()
