"""SimHash near-duplicate detection, with join keys based on the pigeonhole principle.

When split into ``d + m`` blocks, two fingerprints within Hamming distance ``d`` match on at least
``m`` blocks. Using every combination of ``m`` blocks as a join key therefore finds all such pairs
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). ``m`` grows with the corpus to
limit random key collisions.

Fingerprints are deduplicated before the join. Skewed buckets are split into tiles, and tasks emit
only a spanning forest of the edges they verify.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace.llm.arrays import (
    flat_bytes,
    flat_values,
    sizes_to_offsets,
    parent_indices,
    ranges,
    iter_batch_slices,
)
from pitchtrace.llm.range_hashes import hash_byte_ranges
from pitchtrace.llm.tables import document_key, text_udf, join_results
from pitchtrace.llm.words import Words
from pitchtrace.operators.graphs import connected_components
from pitchtrace.operators.hot_keys import HotKeys
from pitchtrace.operators.joins import join_lookup
from pitchtrace.workspace import TASK_ROWS, stage

BITS = 64
SEED = 42
MAX_EXPECTED_COLLISIONS = 32
TILE_FINGERPRINTS = 512
TILES_PER_TASK = 1000
GROUP_ROWS = 1000

_SPACE = ord(" ")
_NORMALIZATION_TABLE = re.sub(rb"\s", b" ", bytes(range(256)).lower())
_LOWEST_BITS = 0x0101010101010101
_BYTE_COUNTER_MAX = 255
_BLOCK_PAIRS = 1 << 18


def near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within ``max_distance`` bits.

    Adds ``fingerprint`` (64 bits as a long), ``component_id`` (the cluster's smallest ID; null if
    all its IDs are null) and ``representative``, which flags the document with that ID. Different
    texts sharing an ID are separate documents, with ties broken by text hash. Null texts and texts
    without words have fingerprint zero and are clustered like any other.
    """
    num_docs = documents.count()
    fingerprints_df = _compute_fingerprints(documents, shingle_words, num_docs)
    clustered = _cluster_fingerprints(fingerprints_df, max_distance, num_docs)
    representatives = clustered.join(
        stage(_select_representatives(clustered), "firsts", num_docs), "component"
    )
    representatives = stage(
        representatives.select("fingerprint", "leader"), "leaders", num_docs
    )

    hot_keys = HotKeys.find(
        clustered, ["fingerprint"], GROUP_ROWS, weight=F.col("copies")
    )
    results = hot_keys.join(
        fingerprints_df, representatives, "inner", spread_by="key"
    ).select(
        "key",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == F.col("key")).alias("representative"),
    )
    return join_results(documents, results)


def without_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` cluster, preserving the input columns."""
    num_docs = documents.count()
    clustered = _cluster_fingerprints(
        _compute_fingerprints(documents, shingle_words, num_docs),
        max_distance,
        num_docs,
    )
    keys = _select_representatives(clustered).select(F.col("leader").alias("key"))
    rows = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    return rows.dropDuplicates(["key"]).join(keys, "key", "semi").select("row.*")


def _compute_fingerprints(
    documents: DataFrame, shingle_words: int, num_docs: int
) -> DataFrame:
    """Compute the ``fingerprint`` of each distinct ``key`` among ``num_docs`` documents."""
    fingerprint_udf = text_udf(
        partial(fingerprints, shingle_words=shingle_words), "long"
    )
    fingerprints_df = documents.select(
        document_key().alias("key"), fingerprint_udf("text").alias("fingerprint")
    )
    return stage(fingerprints_df.distinct(), "fingerprints", num_docs)


def _cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, num_docs: int
) -> DataFrame:
    """Return each fingerprint's ``first`` document, document count (``copies``) and ``component``."""
    precedence = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    deduplicated = fingerprints_df.groupBy("fingerprint").agg(
        F.min(precedence).alias("first"), F.count("*").alias("copies")
    )
    deduplicated = stage(deduplicated, "distinct-fingerprints", num_docs)

    components = connected_components(
        links(deduplicated.select("fingerprint"), max_distance), []
    )
    components = stage(
        components.withColumnRenamed("node", "fingerprint"), "components", num_docs
    )
    clustered = deduplicated.join(components, "fingerprint", "left")
    clustered = clustered.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    return stage(clustered, "groups", num_docs)


def _select_representatives(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("component").agg(F.min("first")["key"].alias("leader"))


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    data, offsets = flat_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    extra_spaces = np.flatnonzero((data[:-1] == _SPACE) & (data[1:] == _SPACE))
    data = np.delete(data, extra_spaces)
    words = Words.find(data != _SPACE, offsets - np.searchsorted(extra_spaces, offsets))

    # With whitespace collapsed to single spaces, each shingle is a contiguous byte range.
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_word = ranges(words.offsets[:-1], shingle_counts)
    last_word = first_word + np.repeat(word_counts - shingle_counts, shingle_counts)
    hashes = hash_byte_ranges(
        data, words.starts[first_word], words.ends[last_word], SEED
    )
    return pa.array(_majority_bits(hashes, shingle_counts))


def _majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each run of hashes, using eight one-byte counters per long."""
    chunk_counts = -(-sizes // _BYTE_COUNTER_MAX)
    starts = np.repeat(
        sizes_to_offsets(sizes)[:-1], chunk_counts
    ) + _BYTE_COUNTER_MAX * ranges(0, chunk_counts)
    counters = [
        np.add.reduceat(hashes >> bit & _LOWEST_BITS, starts) for bit in range(8)
    ]
    bit_counts = np.stack(
        [counter.view(np.uint8) for counter in counters], axis=1
    ).reshape(-1, BITS)
    prefix_sums = np.vstack(
        [np.zeros(BITS, np.int64), bit_counts.cumsum(axis=0, dtype=np.int64)]
    )
    is_majority = (
        2 * np.diff(prefix_sums[sizes_to_offsets(chunk_counts)], axis=0)
        > sizes[:, None]
    )
    return np.packbits(is_majority, bitorder="little").view(np.int64)


def key_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return join key bit masks as signed longs. Near duplicates match under at least one mask."""
    if not 0 <= max_distance <= BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {BITS // 4}")
    min_key_bits = math.log2(max(num_fingerprints / MAX_EXPECTED_COLLISIONS, 1))
    blocks_per_key = 2
    while BITS * blocks_per_key / (blocks_per_key + max_distance) < min_key_bits:
        blocks_per_key += 1
    blocks = np.array_split(np.arange(BITS), blocks_per_key + max_distance)
    block_masks = [sum(1 << int(bit) for bit in block) for block in blocks]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, blocks_per_key)], np.uint64
    )
    return masks.view(np.int64).tolist()


def links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the near-duplicate graph."""
    num_fingerprints = distinct.count()
    masks = [
        F.lit(mask).cast("long") for mask in key_masks(num_fingerprints, max_distance)
    ]
    bucketed = distinct.withColumn("mask", F.explode(F.array(*masks))).select(
        "fingerprint",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
    )
    tile_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / TILE_FINGERPRINTS).alias("tiles")
    )
    num_rows = num_fingerprints * len(masks)
    parallelism = distinct.sparkSession.sparkContext.defaultParallelism
    skewed_buckets = stage(tile_counts.filter("tiles > 1"), "crowded-buckets", num_rows)
    candidates = (
        join_lookup(
            bucketed, skewed_buckets, ["bucket"], "anti", spread_by="fingerprint"
        )
        .groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("a"))
        .filter(F.size("a") > 1)
        .selectExpr("a", "a AS b")
        .coalesce(max(parallelism, num_rows // TASK_ROWS))
    )
    if not skewed_buckets.isEmpty():
        candidates = candidates.unionByName(_build_tile_pairs(bucketed, skewed_buckets))
    return candidates.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance), "a long, b long"
    )


def _build_tile_pairs(bucketed: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Return members ``a`` and ``b`` of each tile pair in a skewed bucket, balanced across tasks."""
    num_tiles, num_tile_pairs = skewed_buckets.selectExpr(
        "sum(tiles)", "sum(tiles * tiles)"
    ).first()
    tiles = (
        join_lookup(bucketed, skewed_buckets, ["bucket"], spread_by="fingerprint")
        .groupBy(
            "bucket", "tiles", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    tile, other_tile = F.col("tile"), F.col("partner")
    num_partitions = max(
        bucketed.sparkSession.sparkContext.defaultParallelism,
        num_tile_pairs // TILES_PER_TASK,
    )
    return (
        stage(tiles, "tiles", num_tiles * TILE_FINGERPRINTS)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .groupBy("bucket", F.least(tile, other_tile), F.greatest(tile, other_tile))
        .agg(
            F.first(
                F.when(tile <= other_tile, F.col("members")), ignorenulls=True
            ).alias("a"),
            F.first(
                F.when(tile >= other_tile, F.col("members")), ignorenulls=True
            ).alias("b"),
        )
        .select("a", "b")
        .dropna()
        .coalesce(num_partitions)
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (left, left_offsets), (right, right_offsets) = map(flat_values, batch.columns)
        row_indices = parent_indices(np.diff(left_offsets))
        pair_counts = np.diff(right_offsets)[row_indices]
        edges = np.empty((2, 0), np.int64)
        compaction_threshold = _BLOCK_PAIRS
        for batch_slice in iter_batch_slices(pair_counts, _BLOCK_PAIRS):
            a = np.repeat(left[batch_slice], pair_counts[batch_slice])
            b = right[
                ranges(
                    right_offsets[row_indices[batch_slice]], pair_counts[batch_slice]
                )
            ]
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a != b
            )
            edges = np.hstack([edges, [a[is_match], b[is_match]]])
            if edges.shape[1] > compaction_threshold:
                edges = _to_star_edges(edges)
                compaction_threshold = 2 * edges.shape[1] + _BLOCK_PAIRS
        yield pa.record_batch(list(_to_star_edges(edges)), names=["a", "b"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to edges from each node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return np.stack([nodes[non_roots], nodes[parent[non_roots]]])
