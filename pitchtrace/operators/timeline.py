"""Window functions over time series of any length.

A window partitioned by match and object processes an entire series in one task. This module splits
each series into blocks of frames instead, and pads each block with the rows it needs from adjacent
blocks. Blocks are processed independently and give the same results as the unsplit series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchtrace.workspace import stage

MIN_BLOCK_LENGTH = 6000

# Minimum ratio of block length to padding, which bounds the duplicated work.
_BLOCK_TO_PADDING = 4


@dataclass(frozen=True)
class Timeline:
    """Block-partitioned windows over one series per ``keys``, ordered by the integer ``axis``.

    ``behind`` and ``ahead`` are the maximum lookback and lookahead along the axis. Call ``cut``,
    apply window functions over ``window``, then call ``trim``. Blocks only stay small if a series
    has few rows per axis value.
    """

    keys: Sequence[str]
    behind: int = 0
    ahead: int = 0
    axis: str = "frame"
    places_per_block: int | None = None

    @property
    def block_length(self) -> int:
        padding = self.behind + self.ahead
        return self.places_per_block or max(
            MIN_BLOCK_LENGTH, _BLOCK_TO_PADDING * padding
        )

    def block_at(self, offset: int = 0) -> Column:
        """Return the block index for the row's axis value plus ``offset``."""
        return F.floor((F.col(self.axis) + offset) / self.block_length)

    def cut(self, df: DataFrame) -> DataFrame:
        """Add ``block``, replicating each row into the adjacent blocks that need it as padding."""
        if not (self.behind or self.ahead):
            return df.withColumn("block", self.block_at())
        blocks = F.sequence(self.block_at(-self.ahead), self.block_at(self.behind))
        return df.withColumn("block", F.explode(blocks))

    def whole(self, df: DataFrame) -> DataFrame:
        """Add a null ``block``. Use instead of ``cut`` for series that are known to be short."""
        return df.withColumn("block", F.lit(None).cast("bigint"))

    def trim(self, df: DataFrame) -> DataFrame:
        """Drop padding rows so that each row appears once, in its own block."""
        return df.filter(F.col("block").isNull() | (F.col("block") == self.block_at()))

    def window(self, *tie_breakers: str | Column) -> WindowSpec:
        return Window.partitionBy(*self.keys, "block").orderBy(self.axis, *tie_breakers)

    def up_to(self, offset: int) -> WindowSpec:
        """Return a window from the start of the block to the current axis value plus ``offset``."""
        return self.window().rangeBetween(Window.unboundedPreceding, offset)

    def sum_between(self, value_col: str, start: int, end: int) -> Column:
        """Sum ``value_col`` over axis offsets ``start`` to ``end`` inclusive; 0 if empty.

        Spark recomputes a sliding frame for every row but evaluates a growing frame incrementally.
        Subtracting two cumulative sums therefore costs the same for any window length.
        """
        upper, lower = (
            F.sum(value_col).over(self.up_to(bound)) for bound in (end, start - 1)
        )
        return F.coalesce(upper, F.lit(0)) - F.coalesce(lower, F.lit(0))

    def count_between(self, value_col: str, start: int, end: int) -> Column:
        """Count non-null values over axis offsets ``start`` to ``end`` inclusive."""
        return F.count(value_col).over(self.up_to(end)) - F.count(value_col).over(
            self.up_to(start - 1)
        )

    def mean_between(self, value_col: str, start: int, end: int) -> Column:
        """Average ``value_col`` over axis offsets ``start`` to ``end`` inclusive; null if empty."""
        args = value_col, start, end
        return F.try_divide(self.sum_between(*args), self.count_between(*args))

    def value_at(self, value_col: str, offset: int) -> Column:
        """Return the value at exactly ``offset``, or null. Requires one row per axis value."""
        is_exact = (
            F.last(self.axis).over(self.up_to(offset)) == F.col(self.axis) + offset
        )
        return F.when(is_exact, F.last(value_col).over(self.up_to(offset)))

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous_<name>`` for the axis and ``columns``, lagged one row across any gap.

        ``columns`` also break ties between rows with the same axis value. Each block is padded with
        the last row of the nearest earlier block, found by aggregating to one row per block.
        """
        last_rows = self._per_block(
            df, F.max(F.struct(self.axis, *columns)).alias("last")
        )
        padding = self._hand_on(last_rows, F.col("last.*"))
        padded = self.cut(df).unionByName(padding, allowMissingColumns=True)
        window = self.window(*columns)
        lag_cols = {
            f"previous_{c}": F.lag(c).over(window) for c in (self.axis, *columns)
        }
        return self.trim(padded.withColumns(lag_cols)).drop("block")

    def with_earlier_max(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``: the series' maximum ``value_col`` at earlier axis values, or null."""
        maxima = self._per_block(
            df, F.max(self.axis).alias(self.axis), F.max(value_col).alias(value_col)
        )
        padding = self._hand_on(
            maxima,
            F.col(self.axis),
            F.max(value_col).over(self._block_order()).alias(value_col),
        )
        padded = self.cut(df).unionByName(padding, allowMissingColumns=True)
        return self.trim(
            padded.withColumn(output_col, F.max(value_col).over(self.up_to(-1)))
        ).drop("block")

    def _per_block(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        return df.groupBy(*self.keys, self.block_at().alias("block")).agg(*aggregates)

    def _block_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("block")

    def _hand_on(self, summaries: DataFrame, *columns: Column) -> DataFrame:
        """Shift each block's summary to the next non-empty block of its series."""
        next_block = F.lead("block").over(self._block_order()).alias("block")
        return summaries.select(*self.keys, next_block, *columns).filter(
            F.col("block").isNotNull()
        )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply ``Timeline.with_previous`` to distinct rows that may be skewed on ``order_by``.

    Range partitions serve as blocks, so blocks are evenly sized. They are materialised because
    recomputing the shuffle could produce different partition boundaries.
    """
    ranges = df.repartitionByRange(*keys, *order_by).withColumn(
        "range", F.spark_partition_id()
    )
    timeline = Timeline(keys, axis="range", places_per_block=1)
    return timeline.with_previous(stage(ranges, "ranges"), *order_by).drop(
        "range", "previous_range"
    )
