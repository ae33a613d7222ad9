"""Exact k-nearest neighbours by Euclidean distance, without comparing all pairs.

Pivots partition the space into Voronoi cells, and large cells are split into tiles. Each item first
searches its own tile. The distance to the k-th neighbour found there becomes its search radius, and
it then searches all cells whose boundary is within that radius (Lu et al., "Efficient Processing of
k Nearest Neighbor Joins using MapReduce", 2012). The pivots affect performance, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace.operators.joins import join_lookup
from pitchtrace.operators.ranking import top_n_per_key
from pitchtrace.workspace import stage

CELL_ITEMS = 256
TILE_ITEMS = 4096
MAX_PIVOTS = 4096

_BLOCK_ROWS = 256
_DECIMALS = 9
_DISTANCE_TOLERANCE = 1e-4


def nearest_neighbours(items: DataFrame, count: int) -> DataFrame:
    """Find up to ``count`` nearest neighbours per item, breaking ties by the lowest item id.

    ``items`` has a unique bigint ``item``, a ``vector`` and a ``family``, and is read several
    times. Items in the same family are never neighbours. The result has ``item``, ``neighbour``,
    ``distance`` and the neighbour's rank as ``place``.
    """
    num_pivots = min(math.ceil(items.count() / CELL_ITEMS), MAX_PIVOTS)
    pivots = np.array(
        [row.vector for row in items.orderBy(F.xxhash64("item")).take(num_pivots)]
    )
    cell_udf = F.arrow_udf(lambda vectors: _cells(pivots, vectors), "long")
    candidate_cells_udf = F.arrow_udf(
        lambda *columns: _find_candidate_cells(pivots, *columns), "array<long>"
    )

    assigned = items.select(
        "item", "family", "vector", cell_udf("vector").alias("cell")
    )
    assigned = stage(assigned, "cells")
    tile_counts = assigned.groupBy("cell").agg(
        F.ceil(F.count("*") / TILE_ITEMS).alias("tiles")
    )
    tile = F.struct("cell", F.pmod(F.xxhash64("item"), "tiles").alias("part"))
    assigned = join_lookup(
        assigned, tile_counts, ["cell"], spread_by="item"
    ).withColumn("tile", tile)

    def collect_by_tile(df: DataFrame, output_col: str) -> DataFrame:
        members = F.sort_array(F.collect_list(F.struct("item", "family", "vector")))
        return df.groupBy("cell", "tile").agg(members.alias(output_col))

    def search(tile_pairs: DataFrame) -> DataFrame:
        schema = "item bigint, neighbour bigint, distance double"
        return tile_pairs.select("seekers", "targets").mapInArrow(
            partial(_search_batches, count), schema
        )

    tiles = stage(collect_by_tile(assigned, "targets"), "tiles")
    radii = (
        search(tiles.withColumn("seekers", F.col("targets")))
        .groupBy("item")
        .agg(F.when(F.count("*") == count, F.max("distance")).alias("reach"))
    )
    radius = F.coalesce("reach", F.lit(math.inf))
    queries = assigned.join(radii, "item", "left").withColumn(
        "cell", F.explode_outer(candidate_cells_udf("vector", radius))
    )
    candidates = search(
        collect_by_tile(queries, "seekers").join(tiles.hint("merge"), "cell")
    )
    return top_n_per_key(
        candidates, ["item"], [F.round("distance", _DECIMALS), "neighbour"], count
    )


def _cells(pivots: np.ndarray, vectors: pa.Array) -> pa.Array:
    nearest = [
        sq_dists.argmin(axis=1) for _, sq_dists in _blocks(_to_matrix(vectors), pivots)
    ]
    return pa.array(np.concatenate(nearest))


def _find_candidate_cells(
    pivots: np.ndarray, vectors: pa.Array, radii: pa.Array
) -> pa.Array:
    """Return the cells that may contain a neighbour within each item's search radius.

    The distance to a cell is at least the distance to the hyperplane halfway between that cell's
    pivot and the item's own pivot.
    """
    cells = []
    for indices, sq_dists in _blocks(_to_matrix(vectors), pivots):
        pivot_dists = (
            np.sqrt(_squared_distances(pivots[sq_dists.argmin(axis=1)], pivots))
            + _DISTANCE_TOLERANCE
        )
        boundary_dists = (sq_dists - sq_dists.min(axis=1, keepdims=True)) / (
            2 * pivot_dists
        )
        cells += map(
            np.flatnonzero,
            boundary_dists <= radii.to_numpy()[indices, None] + _DISTANCE_TOLERANCE,
        )
    return pa.array(cells, pa.list_(pa.int64()))


def _search_batches(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for seekers, targets in zip(*batch.columns, strict=True):
            yield from _brute_force_knn(seekers.values, targets.values, count)


def _brute_force_knn(
    seekers: pa.Array, targets: pa.Array, count: int
) -> Iterator[pa.RecordBatch]:
    query_matrix, target_matrix = (
        _to_matrix(side.field("vector")) for side in (seekers, targets)
    )
    families = pa.concat_arrays([seekers.field("family"), targets.field("family")])
    query_families, target_families = np.split(
        families.dictionary_encode().indices.to_numpy(), [len(seekers)]
    )
    for indices, sq_dists in _blocks(query_matrix, target_matrix):
        sq_dists = np.where(
            query_families[indices, None] == target_families,
            np.inf,
            sq_dists.round(_DECIMALS),
        )
        pairs, local_idx = [], np.arange(len(indices))
        for _ in range(count):
            nearest = sq_dists.argmin(axis=1)
            pairs.append(
                np.stack([indices, nearest])[
                    :, np.isfinite(sq_dists[local_idx, nearest])
                ]
            )
            sq_dists[local_idx, nearest] = np.inf
        query_idx, target_idx = np.hstack(pairs)
        result = {
            "item": seekers.field("item").take(query_idx),
            "neighbour": targets.field("item").take(target_idx),
            "distance": np.linalg.norm(
                query_matrix[query_idx] - target_matrix[target_idx], axis=1
            ),
        }
        yield pa.record_batch(result)


def _blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and squared distances to ``right`` for each block of ``left``."""
    for indices in np.array_split(
        np.arange(len(left)), math.ceil(len(left) / _BLOCK_ROWS)
    ):
        yield indices, _squared_distances(left[indices], right)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_norm_sums = np.square(left).sum(axis=1, keepdims=True) + np.square(right).sum(
        axis=1
    )
    return np.maximum(sq_norm_sums - 2 * left @ right.T, 0)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
