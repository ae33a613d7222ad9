"""Split texts into keyed segments so that identical byte windows always get the same key.

A window's key is its *minimizer*: the minimum hash of its short substrings (k-mers). Adjacent
windows usually share a minimizer, so a run of them is shuffled as one segment, not one row per byte
(Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from pitchtrace.llm.arrays import (
    MULTIPLIERS,
    binary_array,
    sliding_uint64,
    flat_bytes,
    sizes_to_offsets,
    parent_indices,
    ranges,
    mix64,
)

# Source location of a segment. ``variant`` distinguishes different texts that share an ID.
LOCATION_DTYPE = np.dtype(
    [("doc", "<i8"), ("variant", "<i8"), ("start", "<i4"), ("length", "<i4")]
)

_RUN_WINDOWS = 32
_CACHE_BYTES = 1 << 14


class WindowRuns(NamedTuple):
    """Runs of consecutive windows sharing a key, with their buffer offsets and source text indices."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray
    parents: np.ndarray


@dataclass(frozen=True)
class Segments:
    places: np.ndarray
    keys: np.ndarray
    texts: pa.Array

    def __len__(self) -> int:
        return len(self.places)

    def take(self, rows: np.ndarray) -> Segments:
        return Segments(self.places.take(rows), self.keys[rows], self.texts.take(rows))

    @classmethod
    def concatenated(cls, parts: Sequence[Segments]) -> Segments:
        return cls(
            np.concatenate([part.places for part in parts], dtype=LOCATION_DTYPE),
            np.concatenate([part.keys for part in parts]),
            pa.concat_arrays([part.texts for part in parts]),
        )

    def cut(
        self, window_size: int, kmer_size: int, partition: tuple[int, int] = (0, 1)
    ) -> Segments:
        """Split into segments covering each window once, keyed by ``kmer_size``-byte minimizers.

        A ``partition`` of (i, n) selects the i-th of n disjoint key partitions.
        """
        data, offsets = flat_bytes(self.texts)
        starts, window_counts, keys, parents = self.runs(window_size, kmer_size)
        run_indices = np.flatnonzero(
            keys.astype(np.uint16) % partition[1] == partition[0]
        )
        segment_counts = -(-window_counts[run_indices] // _RUN_WINDOWS)
        run_indices = np.repeat(run_indices, segment_counts)
        offsets_in_run = _RUN_WINDOWS * ranges(0, segment_counts)
        starts = starts[run_indices] + offsets_in_run
        lengths = (
            np.minimum(window_counts[run_indices] - offsets_in_run, _RUN_WINDOWS)
            + window_size
            - 1
        )

        locations = self.places.take(parents[run_indices])
        locations["start"] += starts - offsets[parents[run_indices]]
        locations["length"] = lengths
        return Segments(
            locations, keys[run_indices], _substrings(data, starts, lengths)
        )

    def runs(self, window_size: int, kmer_size: int) -> WindowRuns:
        data, offsets = flat_bytes(self.texts)
        minimizers = _minimizers(data, window_size, kmer_size)
        stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
        boundaries = np.ones(len(data) + 1, bool)
        boundaries[1:-1] = minimizers[1:] != minimizers[:-1]
        boundaries[offsets] = boundaries[stops] = True
        boundaries = np.flatnonzero(boundaries)
        parents = parent_indices(np.diff(np.searchsorted(boundaries, offsets)))
        valid_runs = np.flatnonzero(boundaries[:-1] < stops[parents])
        starts = boundaries[valid_runs]
        ends = boundaries[valid_runs + 1]
        return WindowRuns(
            starts, ends - starts, mix64(minimizers[starts]), parents[valid_runs]
        )

    def pack(self, compressor: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
        """Serialize to a compressed header (locations and low 32 key bits) and compressed texts."""
        header = pack_locations(self.places) + self.keys.astype("<u4").tobytes()
        return compressor.compress(header), compressor.compress(
            flat_bytes(self.texts)[0]
        )

    @classmethod
    def unpack(cls, packets: Iterable[tuple[bytes, bytes]]) -> Segments:
        decompress = zstandard.ZstdDecompressor().decompress
        locations = bytearray()
        keys = bytearray()
        data = bytearray()
        for header, payload in packets:
            header = decompress(header)
            keys_offset = (
                len(header) // (LOCATION_DTYPE.itemsize + 4) * LOCATION_DTYPE.itemsize
            )
            locations += unpack_locations(header[:keys_offset]).tobytes()
            keys += header[keys_offset:]
            data += decompress(payload)
        locations = np.frombuffer(locations, LOCATION_DTYPE)
        texts = binary_array(
            np.frombuffer(data, np.uint8), sizes_to_offsets(locations["length"])
        )
        return cls(locations, np.frombuffer(keys, "<u4"), texts)


def pack_locations(locations: np.ndarray) -> bytes:
    """Serialize locations grouped by byte position (byte stream split) to improve compression."""
    return locations.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize).T.tobytes()


def unpack_locations(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(packed, np.uint8)
        .reshape(LOCATION_DTYPE.itemsize, -1)
        .T.ravel()
        .view(LOCATION_DTYPE)
    )


def _minimizers(data: np.ndarray, window_size: int, kmer_size: int) -> np.ndarray:
    """Return the minimum hash of the ``kmer_size``-byte substrings in the window at each offset."""
    chunks = sliding_uint64(np.concatenate([data, np.zeros(window_size, np.uint8)]))
    num_kmers = window_size - kmer_size + 1
    minimizers = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _CACHE_BYTES):
        count = min(_CACHE_BYTES, len(data) - start)
        block = chunks[start : start + count + window_size - 1] << 8 * max(
            8 - kmer_size, 0
        )
        hashes = np.zeros(count + num_kmers - 1, np.uint64)
        for offset in [*range(0, kmer_size - 8, 8), max(kmer_size - 8, 0)]:
            hashes += block[offset : offset + len(hashes)]
            hashes *= MULTIPLIERS[0]
        covered = 1
        while covered < num_kmers:
            step = min(covered, num_kmers - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        minimizers[start : start + count] = hashes
    return minimizers


def _substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    width = lengths.max(initial=1)
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    mask = sliding_window_view(np.arange(2 * width) < width, width)[width - lengths]
    return binary_array(rows[mask], sizes_to_offsets(lengths))
