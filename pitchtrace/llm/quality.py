"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Each text is tokenized into words and punctuation runs. Features are token n-grams and word-shape
n-grams. Shapes encode case, digits and whether a token repeats the previous one, so they generalize
to words unseen in training. Feature values are the square root of the relative term frequency,
which normalizes for text length.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.llm.arrays import (
    flat_bytes,
    parent_indices,
    run_offsets,
    mix64,
    iter_batch_slices,
)
from pitchtrace.llm.tables import UDF_BATCH_BYTES, bounded_sample, text_udf
from pitchtrace.llm.training import fit_and_average_shards
from pitchtrace.llm.words import Words, byte_class, in_class, to_ascii_lowercase
from pitchtrace.operators.joins import join_lookup
from pitchtrace.workspace import stage

SHARD_BYTES = 16 << 20

_VISIBLE = byte_class(rb"\S")
_WORD = byte_class(rb"[0-9A-Za-z\x80-\xff]")
_SHAPE_OF_BYTE = sum(
    shape * np.frombuffer(byte_class(pattern), np.uint8)
    for shape, pattern in enumerate([rb"[a-z\x80-\xff]", rb"[A-Z]", rb"[0-9]"], 1)
)


class SparseRows(NamedTuple):
    """A feature matrix in CSR format, with one row per text delimited by ``offsets``."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes n-grams of up to ``longest`` words to ``2 ** bits`` features; index 0 is the bias."""

    longest: int = 2
    bits: int = 20

    def __call__(self, texts: pa.Array) -> SparseRows:
        data, offsets = flat_bytes(texts)
        byte_classes = in_class(data, _VISIBLE).view(np.uint8) + in_class(data, _WORD)
        words = Words.find(byte_classes, offsets)
        hashes = words.hashes(to_ascii_lowercase(data))
        row_prefixes = words.texts() << self.bits

        keys = [np.arange(len(texts)) << self.bits]
        for terms in (hashes, _hash_word_shapes(data, words, hashes)):
            for length in range(1, self.longest + 1):
                starts, ngrams = words.ngrams(terms, length)
                feature_indices = np.maximum(
                    (ngrams >> (64 - self.bits)).view(np.int64), 1
                )
                keys.append(row_prefixes[starts] | feature_indices)
        keys = np.sort(np.concatenate(keys))

        runs = run_offsets(keys)
        rows = keys[runs[:-1]] >> self.bits
        indices = keys[runs[:-1]] & ((1 << self.bits) - 1)
        values = np.sqrt(np.diff(runs) / np.maximum(np.diff(words.offsets), 1)[rows])
        values[indices == 0] = 1
        return SparseRows(
            indices.astype(np.int32), values.astype(np.float32), run_offsets(rows)
        )


def _hash_word_shapes(data: np.ndarray, words: Words, hashes: np.ndarray) -> np.ndarray:
    is_repeat = np.zeros(len(hashes) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.offsets] = False
    first = _SHAPE_OF_BYTE[data[words.starts]]
    last = _SHAPE_OF_BYTE[data[words.ends - 1]]
    return mix64(np.arange(32))[16 * is_repeat[:-1] + 4 * first + last]


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader (FTRL) optimizer with per-coordinate learning rates."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.1
    epochs: int = 3

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, float]], size: int
    ) -> np.ndarray:
        """Train on the (indices, values, label) examples in order and return the weights."""
        z, grad_sq_sum = np.zeros(size), np.zeros(size)
        for _ in range(self.epochs):
            for indices, values, label in examples:
                old_z = z[indices]
                old_sq_sum = grad_sq_sum[indices]
                weights = self._leader(old_z, old_sq_sum)
                gradient = (_sigmoid(weights @ values) - label) * values
                grad_sq_sum[indices] = new_sq_sum = old_sq_sum + gradient**2
                sigma = (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha
                z[indices] = old_z + gradient - sigma * weights
        return self._leader(z, grad_sq_sum)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class QualityModel:
    features: HashedNgrams
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 40_000,
        vectorizer: HashedNgrams = HashedNgrams(),
        optimizer: Ftrl = Ftrl(),
    ) -> QualityModel:
        """Train on the full text of at most ``max_examples`` labeled documents.

        ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1; rows with a null in either are
        ignored. Rows sharing a ``doc_id`` are aggregated into one example, using the mean label and
        the lexicographically smallest text. A model trained on no examples always predicts 0.5.
        """
        valid_labels = labels.select("doc_id", "label").dropna()
        valid_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
        sampled_labels = stage(
            bounded_sample(valid_labels, max_examples, "doc_id"), "labels"
        )
        examples = (
            join_lookup(
                documents.select("doc_id", "text"),
                sampled_labels,
                ["doc_id"],
                spread_by="text",
            )
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
        )

        def fit_shard(shard: pa.Table) -> np.ndarray:
            texts = shard["text"].combine_chunks()
            indices = []
            values = []
            for batch_slice in iter_batch_slices(
                np.diff(flat_bytes(texts)[1]), UDF_BATCH_BYTES
            ):
                rows = vectorizer(texts[batch_slice])
                indices += np.split(rows.indices, rows.offsets[1:-1])
                values += np.split(rows.values, rows.offsets[1:-1])
            rows = list(zip(indices, values, shard["label"].to_numpy(), strict=True))
            return optimizer.fit(rows, 1 << vectorizer.bits)

        weights = fit_and_average_shards(
            examples, fit_shard, 1 << vectorizer.bits, SHARD_BYTES
        )
        return cls(vectorizer, weights.astype(np.float32))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1, without a shuffle.

        The score depends only on the text. Null and empty texts are scored using only the bias.
        """
        return documents.withColumn("score", self.probability())

    def probability(self, text: str = "text") -> Column:
        return text_udf(self._probabilities, "double")(text)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        rows = self.features(texts)
        products = self.weights[rows.indices] * rows.values
        return pa.array(
            _sigmoid(np.bincount(parent_indices(np.diff(rows.offsets)), products))
        )
