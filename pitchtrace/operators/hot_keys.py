"""Detect hot keys (those with too many rows for one task) and apply skew handling only to them.

Per-frame or per-player work is cheapest when each group is processed in a single task. One counting
pass over the key columns confirms that this is safe for nearly all groups and identifies the rest,
such as the repeated frame of a stalled feed. Those use a slower path that gives the same result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchtrace.operators.joins import (
    join_lookup,
    join_lookup_null_safe,
    is_broadcastable,
)
from pitchtrace.workspace import get_shuffle_partitions, stage

logger = logging.getLogger(__name__)

BUNDLE_COPIES = 1000
# Maximum number of hot keys kept on the driver after counting. Larger sets are staged as a table.
LISTED_KEYS = 100_000

Transform = Callable[[DataFrame], DataFrame]


def as_they_are(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class HotKeys:
    """The hot values of ``columns``, stored as hashes in ``digests`` (None if there are none).

    Hashing also handles null keys. A collision is harmless: both keys just take the slower path.
    """

    columns: Sequence[str]
    digests: DataFrame | None

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        limit: int,
        weight: Column | int = 1,
    ) -> HotKeys:
        """Find the keys with more than ``limit`` rows, counting each row ``weight`` times."""
        key_counts = rows.groupBy(F.xxhash64(*columns).alias("digest")).agg(
            F.sum(F.lit(weight)).alias("size")
        )
        hot = key_counts.filter(F.col("size") > limit).select("digest")
        if not (collected := [row.digest for row in hot.take(LISTED_KEYS + 1)]):
            return cls(columns, None)
        logger.info(
            "some values of (%s) hold more than %d rows", ", ".join(columns), limit
        )
        if len(collected) <= LISTED_KEYS:
            digests = rows.sparkSession.createDataFrame(pa.table({"digest": collected}))
        else:
            digests = stage(hot, "hot-keys")
        # If there are too many to broadcast, use a regular join and let AQE handle the skew.
        return cls(
            columns, F.broadcast(digests) if is_broadcastable(digests) else digests
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``rows`` into non-hot and hot rows. The latter is None if no key is hot."""
        if self.digests is None:
            return rows, None
        return self._part(rows, "anti"), self._part(rows, "semi")

    def route(
        self,
        rows: DataFrame,
        calm: Transform = as_they_are,
        hot: Transform = as_they_are,
    ) -> DataFrame:
        """Apply ``hot`` to the rows of hot keys and ``calm`` to all others."""
        non_hot_rows, hot_rows = self.split(rows)
        return (
            calm(non_hot_rows)
            if hot_rows is None
            else calm(non_hot_rows).unionByName(hot(hot_rows))
        )

    def join(
        self, rows: DataFrame, lookup: DataFrame, how: str, spread_by: str
    ) -> DataFrame:
        """Inner, left or anti join ``rows`` to a ``lookup`` of any size with few rows per key."""

        def join_hot_rows(hot_rows: DataFrame) -> DataFrame:
            hot_lookup = stage(self._part(lookup, "semi"), "hot-lookup")
            return join_lookup(
                hot_rows, hot_lookup, self.columns, how, spread_by=spread_by
            )

        return self.route(
            rows, lambda calm: calm.join(lookup, list(self.columns), how), join_hot_rows
        )

    def with_aggregates(
        self, rows: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: Column
    ) -> DataFrame:
        """Add each group's ``aggregates`` to its rows. ``keys`` must include ``columns``."""

        def aggregate_over_window(calm: DataFrame) -> DataFrame:
            window = Window.partitionBy(*keys)
            return calm.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )

        def aggregate_and_join(hot: DataFrame) -> DataFrame:
            totals = hot.groupBy(*keys).agg(
                *(v.alias(name) for name, v in aggregates.items())
            )
            return join_lookup_null_safe(
                hot, stage(totals, "hot-totals"), keys, spread_by
            )

        return self.route(rows, aggregate_over_window, aggregate_and_join)

    def _part(self, rows: DataFrame, how: str) -> DataFrame:
        hashed = rows.withColumn("digest", F.xxhash64(*self.columns))
        return hashed.join(self.digests, "digest", how).drop("digest")


def counted_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and count their ``copies``, using partial aggregation before the shuffle."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def expand_copies(rows: DataFrame) -> DataFrame:
    """Reverse ``counted_copies`` in parallel, flagging all but one copy of a row as ``repeat``."""
    return (
        split_into_bundles(rows)
        .repartition(get_shuffle_partitions(rows.sparkSession), *rows.columns, "bundle")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .withColumn("repeat", (F.col("bundle") > 0) | (F.col("copy") > 1))
        .drop("copies", "bundle", "copy")
    )


def split_into_bundles(rows: DataFrame) -> DataFrame:
    """Split rows with many ``copies`` into numbered bundles that can go to different tasks."""
    offsets = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(BUNDLE_COPIES))
    return rows.withColumn("bundle", F.explode(offsets)).withColumn(
        "copies", F.least(F.col("copies") - F.col("bundle"), F.lit(BUNDLE_COPIES))
    )
