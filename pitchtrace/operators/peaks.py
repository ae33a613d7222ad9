"""Find where a series reaches its maximum, within a tolerance.

Input rows come from ``Timeline.trim``. A row can only be near its series' maximum if it is near its
block's maximum, so blocks are filtered locally and only the remaining candidates are shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchtrace.operators.joins import join_lookup, join_lookup_null_safe
from pitchtrace.operators.ranking import lowest
from pitchtrace.workspace import stage


def filter_peak_candidates(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Keep the rows within ``tolerance`` of their block's maximum in any of ``value_cols``."""
    window = Window.partitionBy(*keys, "block")
    near_max = reduce(
        operator.or_,
        (F.col(c) >= F.max(c).over(window) - tolerance for c in value_cols),
    )
    return df.withColumn("near_best", near_max).filter("near_best").drop("near_best")


def find_earliest_peak(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tolerance: float,
    across: Sequence[str] = (),
) -> DataFrame:
    """Return the earliest row per key within ``tolerance`` of the maximum, added as ``best``.

    If a key has several series, ``across`` identifies them, and the lowest series takes precedence.
    """
    series_keys = [*keys, *across]
    other_cols = [
        name
        for name in df.columns
        if name not in (*series_keys, "block", "frame", value_col)
    ]
    candidates = filter_peak_candidates(df, series_keys, [value_col], tolerance)
    # A constant series ties in every frame; only the earliest row for each value can be the peak.
    deduplicated = lowest(
        candidates, [*series_keys, "block", value_col], ["frame", *other_cols]
    )
    with_max = deduplicated.withColumn(
        "best", F.max(value_col).over(Window.partitionBy(*keys))
    )
    peaks = with_max.filter(F.col(value_col) >= F.col("best") - tolerance)
    return lowest(peaks, keys, [*across, "frame", value_col, "best", *other_cols])


@dataclass(frozen=True)
class TiedPeaks:
    """Find every frame whose value is within ``tolerance`` of its series' maximum.

    Both methods return the ``keys``, ``frame`` and the maximum as ``best``.
    """

    keys: Sequence[str]
    value: str
    tolerance: float

    def in_place(self, df: DataFrame) -> DataFrame:
        """Find the peaks of short series within their existing partitions. Frames may repeat."""
        max_value = F.max(self.value).over(Window.partitionBy(*self.keys))
        return self._near_best(df.withColumn("best", max_value)).distinct()

    def in_passes(self, df: DataFrame) -> DataFrame:
        """Find peaks in series of any length with one row per frame. Reads ``df`` repeatedly."""
        max_values = df.groupBy(*self.keys).agg(F.max(self.value).alias("best"))
        return self._near_best(join_lookup_null_safe(df, max_values, self.keys))

    def _near_best(self, df: DataFrame) -> DataFrame:
        peaks = df.filter(F.col(self.value) >= F.col("best") - self.tolerance)
        return peaks.select(*self.keys, "frame", "best")


@dataclass(frozen=True)
class NonOverlappingPeaks:
    """Select up to ``count`` peaks per series, separated by more than ``apart`` frames.

    Peaks are selected greedily, as by ``find_earliest_peak``, from the rows that previous peaks
    have not excluded. Both methods return the ``keys``, ``place``, ``frame`` and ``value``.
    """

    keys: Sequence[str]
    value: str
    tolerance: float
    count: int
    apart: int

    def in_place(self, df: DataFrame) -> DataFrame:
        """Select all peaks of short series within their existing partitions."""
        window = Window.partitionBy(*self.keys)
        value = F.col(self.value)
        frame = F.col("frame")
        unranked = F.col("place").isNull()
        near_max = unranked & (value >= F.col("best") - self.tolerance)
        df = df.withColumn("place", F.lit(None).cast("int"))
        for rank in range(1, self.count + 1):
            df = (
                df.withColumn("best", F.max(F.when(unranked, value)).over(window))
                .withColumn("pick", F.min(F.when(near_max, frame)).over(window))
                .withColumn(
                    "place", F.coalesce("place", F.when(frame == F.col("pick"), rank))
                )
                .filter(~unranked | (F.abs(frame - F.col("pick")) > self.apart))
            )
        return df.filter(~unranked).select(*self.keys, "place", "frame", self.value)

    def in_passes(self, df: DataFrame) -> DataFrame:
        """Select the peaks of series of any length, with one pass over the blocks per peak."""
        remaining, selected = stage(df, "candidates"), []
        for rank in range(1, self.count + 1):
            if selected:
                previous = selected[-1].select(*self.keys, F.col("frame").alias("pick"))
                no_overlap = F.abs(F.col("frame") - F.col("pick")) > self.apart
                remaining = (
                    join_lookup(remaining, previous, self.keys)
                    .filter(no_overlap)
                    .drop("pick")
                )
            peaks = find_earliest_peak(remaining, self.keys, self.value, self.tolerance)
            ranked = peaks.select(
                *self.keys, F.lit(rank).alias("place"), "frame", self.value
            )
            selected.append(stage(ranked, "picks"))
        return reduce(DataFrame.unionByName, selected)
