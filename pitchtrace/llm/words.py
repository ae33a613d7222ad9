"""Vectorized word splitting for batches of texts, using byte offsets and hashes, not strings."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

from pitchtrace.llm.arrays import (
    MULTIPLIERS,
    sliding_uint64,
    sizes_to_offsets,
    parent_indices,
    ranges,
    mix64,
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build an ``in_class`` lookup table of the bytes that match a regular expression."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


def in_class(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def to_ascii_lowercase(data: np.ndarray) -> np.ndarray:
    """Convert A-Z to a-z, leaving all other bytes unchanged."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


class Words(NamedTuple):
    """The byte range of each word, with ``offsets`` delimiting the words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def find(
        cls,
        classes: np.ndarray,
        text_offsets: np.ndarray,
        standalone: np.ndarray | None = None,
    ) -> Words:
        """Find runs of bytes with the same nonzero class, splitting at each ``standalone`` byte."""
        edges = np.ones(len(classes) + 1, bool)
        edges[1:-1] = classes[1:] != classes[:-1]
        edges[text_offsets] = True
        if standalone is not None:
            edges[:-1] |= standalone
        in_word = classes.astype(bool, copy=False)
        starts = np.flatnonzero(edges[:-1] & in_word)
        ends = np.flatnonzero(edges[1:] & in_word) + 1
        return cls(starts, ends, np.searchsorted(starts, text_offsets))

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(np.diff(self.offsets))

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        chunks = sliding_uint64(data)
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * ranges(1, tail_counts)
        tail_chunks = chunks[self.starts[word_indices] + byte_offsets]
        tail_chunks &= _LOW_BYTES[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        tail_chunks = mix64(
            tail_chunks + byte_offsets.astype(np.uint64) * MULTIPLIERS[0]
        )
        hashes[long_words] += np.add.reduceat(
            tail_chunks, sizes_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def ngrams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each word n-gram. N-grams never span texts."""
        count = max(len(hashes) - n + 1, 0)
        ngram_hashes = hashes[:count]
        for shift in range(1, n):
            ngram_hashes = ngram_hashes * MULTIPLIERS[0] + hashes[shift : shift + count]
        start_indices = ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - n + 1, 0)
        )
        return start_indices, ngram_hashes[start_indices]
