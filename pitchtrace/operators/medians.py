"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import cell


def exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], bin_width: float
) -> DataFrame:
    """Compute ``median_<column>`` per key. Keys and values must be non-null; ``df`` is read twice.

    Spark's ``median`` holds all of a group's values in one task's memory. This uses a histogram to
    find the one or two bins containing the median ranks, and sorts only the values in those bins.
    """
    series_keys = [*keys, "measure"]
    values = df.unpivot(list(keys), list(columns), "measure", "value").withColumn(
        "bin", cell("value", bin_width)
    )

    series_window = Window.partitionBy(*series_keys)
    histogram = values.groupBy(*series_keys, "bin").count()
    median_bins = (
        histogram.withColumn("total", F.sum("count").over(series_window))
        .withColumn("through", F.sum("count").over(series_window.orderBy("bin")))
        .filter(_contains_median_rank())
        .select(
            *series_keys,
            "bin",
            "total",
            (F.col("through") - F.col("count")).alias("below"),
        )
    )

    bin_window = Window.partitionBy(*series_keys, "bin").orderBy("value")
    middle_values = (
        values.groupBy(*series_keys, "bin", "value")
        .count()
        .join(median_bins, [*series_keys, "bin"])
        .withColumn("through", F.col("below") + F.sum("count").over(bin_window))
        .filter(_contains_median_rank())
    )
    medians = middle_values.groupBy(*keys).pivot("measure", list(columns)).avg("value")
    return medians.withColumnsRenamed({name: f"median_{name}" for name in columns})


def _contains_median_rank() -> Column:
    """Check if the ``count`` ranks ending at ``through`` include a median rank of ``total``."""
    cumulative_count = F.col("through")
    total = F.col("total")
    return (2 * cumulative_count >= total) & (
        2 * (cumulative_count - F.col("count")) <= total
    )
