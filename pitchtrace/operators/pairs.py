"""Pairwise distances between the points of a frame, without a self-join.

The points of a frame are collected into one small array, which is reduced within its row. A hot
frame is split into tiles, with one array per tile pair, to distribute the quadratic work across
tasks. In both cases, each pair of points is evaluated in exactly one array.

Points have the columns ``label``, ``x`` and ``y`` besides their keys, which include the frame.
Points with the same label are never paired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import length
from pitchtrace.functions.point_lists import pair_summary
from pitchtrace.operators.hot_keys import HotKeys, split_into_bundles, counted_copies
from pitchtrace.operators.joins import join_lookup
from pitchtrace.workspace import get_shuffle_partitions, stage

TILE_POINTS = 400


def aggregate_pair_distances(
    points: DataFrame, keys: Sequence[str], hot_frames: HotKeys, *aggregates: Column
) -> DataFrame:
    """Compute the number of ``pairs``, their ``total_distance`` and the ``longest`` per group.

    Groups without a pair are omitted. Any extra ``aggregates`` are computed over a group's points.
    """

    def aggregate_untiled(df: DataFrame) -> DataFrame:
        point_list = F.collect_list(F.struct("label", "x", "y")).alias("points")
        return _summarise_pairs(df.groupBy(*keys).agg(point_list, *aggregates))

    def aggregate_tiled(df: DataFrame) -> DataFrame:
        partials = _summarise_pairs(
            collect_tiled_point_lists(df.select(*keys, "label", "x", "y"), keys)
        )
        totals = partials.groupBy(*keys).agg(
            F.sum("pairs").alias("pairs"),
            F.sum("total_distance").alias("total_distance"),
            F.max("longest").alias("longest"),
        )
        return (
            totals.join(df.groupBy(*keys).agg(*aggregates), list(keys))
            if aggregates
            else totals
        )

    return hot_frames.route(points, aggregate_untiled, aggregate_tiled)


def generate_pairs(
    points: DataFrame, keys: Sequence[str], hot_frames: HotKeys
) -> DataFrame:
    """Return one row per pair, with ``label_a < label_b``. Use only to output individual pairs."""
    a, b = F.col("a"), F.col("b")
    pair_cols = [
        *keys,
        a["label"].alias("label_a"),
        b["label"].alias("label_b"),
        length(a["x"] - b["x"], a["y"] - b["y"]).alias("distance"),
    ]

    def explode_pairs(point_lists: DataFrame) -> DataFrame:
        exploded = point_lists.withColumn("a", F.explode("points"))
        return exploded.withColumn("b", F.explode("points")).filter(
            a["label"] < b["label"]
        )

    def generate_tiled(df: DataFrame) -> DataFrame:
        return (
            explode_pairs(
                _build_tile_pairs(split_into_bundles(counted_copies(df)), keys)
            )
            .filter(a["side"] == -b["side"])
            .withColumn(
                "copy", F.explode(F.sequence(F.lit(1), a["copies"] * b["copies"]))
            )
            .select(*pair_cols)
        )

    return hot_frames.route(
        points,
        lambda df: explode_pairs(collect_point_lists(df, keys)).select(*pair_cols),
        generate_tiled,
    )


def collect_point_lists(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect one ``points`` array per group. Use only for groups that are known to be small."""
    point = F.struct(*(name for name in points.columns if name not in keys))
    return points.groupBy(*keys).agg(F.collect_list(point).alias("points"))


def collect_tiled_point_lists(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect a ``points`` array for each tile or tile pair of a group that can contain a pair.

    Identical points are deduplicated. Each gains ``copies`` and ``side``; see ``pair_summary``.
    """
    return _build_tile_pairs(counted_copies(points), keys)


def _summarise_pairs(point_lists: DataFrame) -> DataFrame:
    with_pairs = point_lists.filter(
        F.array_min("points.label") < F.array_max("points.label")
    )
    other_cols = [name for name in point_lists.columns if name != "points"]
    return with_pairs.withColumn("summary", pair_summary("points")).select(
        *other_cols, "summary.*"
    )


def _build_tile_pairs(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    points = stage(points, "crowded-points")
    first_tile = F.col("first_tile")
    end_tile = F.col("end_tile")
    other_tile = F.col("other")
    own_tile = first_tile + F.pmod(F.xxhash64(*points.columns), end_tile - first_tile)
    upper_start = F.when(F.col("exclusive"), end_tile).otherwise(first_tile)
    partner_tiles = F.concat(
        _range(F.lit(0), first_tile), _range(upper_start, F.col("tiles"))
    )
    replicated = (
        _with_tile_range(points, keys)
        .withColumn("other", F.explode(partner_tiles))
        .select(
            *(name for name in points.columns if name != "bundle"),
            F.signum(own_tile - other_tile).cast("int").alias("side"),
            F.least(own_tile, other_tile).alias("low_tile"),
            F.greatest(own_tile, other_tile).alias("high_tile"),
        )
    )
    # The work is quadratic in the data size, so AQE must not coalesce these partitions by size.
    tile_pair_keys = [*keys, "low_tile", "high_tile"]
    partitioned = replicated.repartition(
        get_shuffle_partitions(points.sparkSession), *tile_pair_keys
    )
    return collect_point_lists(partitioned, tile_pair_keys).drop(
        "low_tile", "high_tile"
    )


def _with_tile_range(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each label's tile range ``[first_tile, end_tile)`` and the group's number of ``tiles``.

    Most labels share the first tiles. A label with more than ``TILE_POINTS`` points gets its own
    ``exclusive`` tiles, which need not be compared because a label never pairs with itself. The
    other labels are aggregated first, so a group's layout has at most one row per tile.
    """
    exclusive_label = F.when(F.col("count") > TILE_POINTS, F.col("label")).alias(
        "label"
    )
    group_window = Window.partitionBy(*keys)
    num_tiles = F.col("size")
    end_tile = F.sum(num_tiles).over(group_window.orderBy(F.asc_nulls_first("label")))
    tile_range = F.struct(
        F.col("label").isNotNull().alias("exclusive"),
        (end_tile - num_tiles).alias("first_tile"),
        end_tile.alias("end_tile"),
        F.sum(num_tiles).over(group_window).alias("tiles"),
    )
    label_groups = (
        points.groupBy(*keys, "label").count().groupBy(*keys, exclusive_label)
    )
    layout = label_groups.agg(F.ceil(F.sum("count") / TILE_POINTS).alias("size"))
    layout = stage(
        layout.select(*keys, "label", tile_range.alias("own")), "tile-layout"
    )

    shared = layout.filter(~F.col("own.exclusive")).select(
        *keys, F.col("own").alias("shared")
    )
    joined = join_lookup(points, layout, [*keys, "label"], "left", spread_by="x")
    joined = join_lookup(joined, shared, keys, "left", spread_by="x")
    return joined.withColumn("own", F.coalesce("own", "shared")).select(
        *points.columns, "own.*"
    )


def _range(start: Column, stop: Column) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())
