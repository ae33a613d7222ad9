"""Exact top-k inner product search using a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it (Jagadish et al., "iDistance",
2005). Vectors are range-partitioned on that key into *shards*. Within a shard, short runs of
vectors with the same pivot form *annuli*. The triangle inequality gives a lower bound on the
distance from a query to any vector in an annulus. Since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, this
also gives an upper bound on their scores.

A query first searches its home shard, the one covering its own key. Its k-th best score there
becomes the pruning threshold (``floor``), and it is then routed only to shards whose upper bound
reaches that threshold. Within a shard, annuli are scanned in descending order of upper bound until
one cannot reach the k-th best score. Each task holds one shard and one block of queries; only the
pivots and a bounded-size shard directory are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchtrace.llm.arrays import (
    flat_values,
    list_array,
    sizes_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
)
from pitchtrace.llm.tables import bounded_sample
from pitchtrace.workspace import get_shuffle_partitions, stage

MAX_PIVOTS = 1024
DIRECTORY_RANGES = 1 << 14
SHARD_VECTORS = 1 << 14
ANNULUS_VECTORS = 128
BLOCK_QUERIES = 2048

_NO_SCORE = np.iinfo(np.int64).min
_MATRIX_CELLS = 1 << 20
_ROUNDING_TOLERANCE = 1e-6
_SEARCH_RESULT_SCHEMA = (
    "query_id long, vector array<long>, shard int, ids array<long>, scores array<long>"
)


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each ``embedding`` component x to floor(scale * x).

    Drops rows with a null id, a null vector, or a null or non-finite component. Also drops vectors
    whose norm is 2**31 or more after scaling, because their scores could overflow a long.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm < 2.0**62)
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


class _Annuli(NamedTuple):
    """Groups of vectors between two radii around a pivot, each with maximum norm ``longest``."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def gaps(self, distances: np.ndarray) -> np.ndarray:
        """Return each query's minimum distance to each annulus, given its pivot distances."""
        pivot_distance = distances[:, self.pivot]
        return np.maximum(
            np.maximum(pivot_distance - self.outer, self.inner - pivot_distance), 0
        )

    def bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        sq_norms = norms**2 + self.longest**2
        by_distance = (sq_norms - self.gaps(_pivot_distances(queries, pivots)) ** 2) / 2
        by_radius = (queries @ pivots.T)[:, self.pivot] + norms * self.outer
        return np.minimum(by_distance, by_radius) + _ROUNDING_TOLERANCE * (
            sq_norms + self.outer**2
        )


@dataclass(frozen=True)
class _ShardDirectory:
    """Query routing table mapping each pivot's annuli to the shards ``first`` through ``last``."""

    pivots: np.ndarray
    annuli: _Annuli
    first: np.ndarray
    last: np.ndarray

    def to_home_shard(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, queries in self._blocks(batches):
            distances = _pivot_distances(queries, self.pivots)
            nearest = (
                distances[:, self.annuli.pivot] + self.annuli.gaps(distances)
            ).argmin(axis=1)
            yield _route_queries(batch, np.arange(len(batch)), self.first[nearest])

    def to_other_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, queries in self._blocks(batches):
            thresholds = batch["floor"].to_numpy()[:, None]
            query, entry = np.nonzero(
                self.annuli.bounds(queries, self.pivots) >= thresholds
            )
            counts = (self.last - self.first + 1)[entry]
            routes = np.unique(
                np.repeat(query, counts) << 32 | ranges(self.first[entry], counts)
            )
            query, shard = routes >> 32, routes & 0xFFFFFFFF
            unsearched = np.flatnonzero(shard != batch["shard"].to_numpy()[query])
            for chunk in np.array_split(
                unsearched, len(unsearched) // BLOCK_QUERIES + 1
            ):
                yield _route_queries(batch, query[chunk], shard[chunk])

    def _blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        if not len(self.first):
            return
        block_size = max(_MATRIX_CELLS // max(len(self.first), int(self.last.max())), 1)
        for batch in batches:
            for start in range(0, len(batch), block_size):
                block = batch[start : start + block_size]
                yield block, _to_matrix(block["vector"], self.pivots.shape[1])


def _route_queries(
    queries: pa.RecordBatch, rows: np.ndarray, shards: np.ndarray
) -> pa.RecordBatch:
    selected = queries.select(["query_id", "vector", "floor"]).take(rows)
    return selected.append_column("shard", pa.array(shards, pa.int32()))


@dataclass(frozen=True)
class PivotIndex:
    entries: DataFrame
    directory: _ShardDirectory

    @classmethod
    def build(cls, vectors: DataFrame, sample_size: int = 8192) -> PivotIndex:
        """Index all rows from ``quantize_embeddings``, fitting the pivots on ``sample_size`` rows.

        Vectors with fewer dimensions are zero-padded.
        """
        vectors = stage(vectors.select("vec_id", "vector"), "vectors")
        num_vectors, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        sample = bounded_sample(vectors, sample_size, "vec_id", "vector").toArrow()[
            "vector"
        ]
        sample = _to_matrix(sample.combine_chunks(), dim or 1)
        pivots = _k_means(sample, min(math.isqrt(num_vectors), MAX_PIVOTS))

        @F.arrow_udf("pivot long, distance double, length double")
        def compute_key(lists: pa.Array) -> pa.Array:
            matrix = _to_matrix(lists, pivots.shape[1])
            nearest = _nearest_pivots(matrix, pivots)
            norms = [
                np.linalg.norm(rows, axis=1)
                for rows in (matrix - pivots[nearest], matrix)
            ]
            return pa.StructArray.from_arrays(
                [nearest, *norms], ["pivot", "distance", "length"]
            )

        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        num_shards = max(math.ceil(num_vectors / SHARD_VECTORS), parallelism)
        keyed = vectors.withColumn("key", compute_key("vector")).select(
            "vec_id", "vector", "key.*"
        )
        # Include the id and source partition id to reduce skew from duplicate vectors.
        partitioned = keyed.repartitionByRange(
            num_shards, "pivot", "distance", "vec_id", F.spark_partition_id()
        )
        entries = stage(
            partitioned.withColumn("shard", F.spark_partition_id()), "pivot-index"
        )

        shard_stats = (
            entries.groupBy(
                F.floor(F.col("shard") / math.ceil(num_shards / DIRECTORY_RANGES)),
                "pivot",
            )
            .agg(
                F.min("distance"),
                F.max("distance"),
                F.max("length"),
                F.min("shard"),
                F.max("shard"),
            )
            .toArrow()
        )
        _, *annuli, first_shard, last_shard = (
            column.to_numpy() for column in shard_stats.columns
        )
        return cls(
            entries, _ShardDirectory(pivots, _Annuli(*annuli), first_shard, last_shard)
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's k highest inner products as ``query_id, rank, vec_id, score``.

        Ties are broken by ascending id. A query with fewer than k candidates returns all of them.
        Rows with the query's own id are excluded. Queries are deduplicated, but duplicate
        candidates can occupy several ranks.
        """
        queries = queries.select(F.col("vec_id").alias("query_id"), "vector").distinct()
        queries = stage(queries.withColumn("floor", F.lit(_NO_SCORE)), "queries")
        num_blocks = max(math.ceil(queries.count() / BLOCK_QUERIES), 1)
        schema = "query_id long, vector array<long>, floor long, shard int"

        home_hits = self._visit(
            queries.mapInArrow(self.directory.to_home_shard, schema), num_blocks, k
        )
        home_hits = stage(home_hits, "home-results")
        with_threshold = home_hits.withColumn(
            "floor", F.coalesce(F.get("scores", k - 1), F.lit(_NO_SCORE))
        )
        other_hits = self._visit(
            with_threshold.mapInArrow(self.directory.to_other_shards, schema),
            num_blocks,
            k,
        )

        rank_window = Window.partitionBy("query_id", "variant").orderBy(
            F.desc("score"), "vec_id"
        )
        return (
            home_hits.unionByName(other_hits)
            .select(
                "query_id",
                F.xxhash64("vector").alias("variant"),
                F.inline(F.arrays_zip("ids", "scores")).alias("vec_id", "score"),
            )
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= k)
        )

    def _visit(self, routes: DataFrame, num_blocks: int, k: int) -> DataFrame:
        """Cogroup each shard with each block of queries routed to it, and search the shard."""
        pivots = self.directory.pivots
        num_partitions = get_shuffle_partitions(routes.sparkSession)
        block = F.pmod(F.xxhash64("query_id", "vector"), F.lit(num_blocks))
        routes = stage(routes.withColumn("block", block), "visits")
        replicas = self.entries.join(
            routes.select("shard", "block").distinct(), "shard"
        )

        def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(queries, shard, pivots, k)

        def group(rows: DataFrame):
            rows = rows.select(*(F.col(name).alias(name) for name in rows.columns))
            return rows.repartition(num_partitions, "shard", "block").groupBy(
                "shard", "block"
            )

        return (
            group(routes)
            .cogroup(group(replicas))
            .applyInArrow(search, _SEARCH_RESULT_SCHEMA)
        )


def _search_shard(
    routes: pa.Table, shard: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    shard = shard.sort_by([("pivot", "ascending"), ("distance", "ascending")])
    ids = shard["vec_id"].to_numpy()
    query_ids = routes["query_id"].to_numpy()
    vectors = _to_matrix(shard["vector"].combine_chunks(), pivots.shape[1])
    queries = _to_matrix(routes["vector"].combine_chunks(), pivots.shape[1])
    annuli, edges = _build_annuli(shard)
    bounds = annuli.bounds(queries, pivots)
    ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)

    thresholds = routes["floor"].to_numpy().copy()
    best_scores, best_ids = np.full((2, len(queries), k), _NO_SCORE)
    # Each query scans the annuli in its own rank order. The rank range grows geometrically to keep
    # the matrix multiplications large.
    start = 0
    while (
        active := (ranks >= start)
        & (ranks <= 4 * start)
        & (bounds >= thresholds[:, None])
    ).any():
        for annulus in np.flatnonzero(active.any(axis=0)):
            rows = np.flatnonzero(active[:, annulus])
            members = slice(*edges[annulus : annulus + 2])
            scores = _inner_products(queries[rows], vectors[members])
            scores[query_ids[rows, None] == ids[members]] = _NO_SCORE
            meets_threshold = scores.max(axis=1) >= thresholds[rows]
            rows = rows[meets_threshold]
            scores = scores[meets_threshold]
            candidates = np.hstack(
                [best_ids[rows], np.broadcast_to(ids[members], scores.shape)]
            )
            scores = np.hstack([best_scores[rows], scores])
            top_indices = np.lexsort((candidates, ~scores))[:, :k]
            best_scores[rows] = np.take_along_axis(scores, top_indices, axis=1)
            best_ids[rows] = np.take_along_axis(candidates, top_indices, axis=1)
            thresholds[rows] = np.maximum(thresholds[rows], best_scores[rows, -1])
        start = 4 * start + 1

    is_hit = (best_scores > _NO_SCORE) & (best_scores >= thresholds[:, None])
    offsets = sizes_to_offsets(is_hit.sum(axis=1))
    return (
        routes.select(["query_id", "vector", "shard"])
        .append_column("ids", list_array(best_ids[is_hit], offsets))
        .append_column("scores", list_array(best_scores[is_hit], offsets))
    )


def _build_annuli(shard: pa.Table) -> tuple[_Annuli, np.ndarray]:
    pivot, distance, norm = (
        shard[name].to_numpy() for name in ("pivot", "distance", "length")
    )
    starts = np.flatnonzero(
        ranges(0, np.diff(run_offsets(pivot))) % ANNULUS_VECTORS == 0
    )
    edges = np.append(starts, len(shard))
    max_norms = np.maximum.reduceat(norm, starts)
    return (
        _Annuli(pivot[starts], distance[starts], distance[edges[1:] - 1], max_norms),
        edges,
    )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, in float64 if all partial sums fit exactly, else in int64."""
    if np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.T.astype(np.int64)


def _to_matrix(lists: pa.Array, dim: int) -> np.ndarray:
    """Convert lists to a float64 matrix, zero-padding or truncating each row to ``dim`` columns.

    Truncation does not affect scores, because indexed vectors are zero beyond that dimension.
    """
    values, offsets = flat_values(lists)
    rows = parent_indices(np.diff(offsets))
    columns = ranges(0, np.diff(offsets))
    matrix = np.zeros((len(lists), dim))
    in_bounds = columns < dim
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _pivot_distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _nearest_pivots(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    blocks = np.array_split(rows, len(rows) * len(pivots) // _MATRIX_CELLS + 1)
    return np.concatenate(
        [_pivot_distances(block, pivots).argmin(axis=1) for block in blocks]
    )


def _k_means(
    sample: np.ndarray, max_pivots: int, num_iterations: int = 5
) -> np.ndarray:
    """Fit up to ``max_pivots`` pivots. Their quality affects pruning, but not correctness."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = np.unique(sample[:max_pivots], axis=0)
    for _ in range(num_iterations):
        nearest = _nearest_pivots(sample, pivots)
        order = np.argsort(nearest)
        offsets = run_offsets(nearest[order])
        pivots = (
            np.add.reduceat(sample[order], offsets[:-1]) / np.diff(offsets)[:, None]
        )
    return pivots
