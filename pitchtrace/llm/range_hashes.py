"""Vectorized XXH64 over many short ranges of a buffer, avoiding a Python object per range."""

from __future__ import annotations

import numpy as np
import xxhash

from pitchtrace.llm.arrays import sliding_uint64

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5

_STRIPE_BYTES = 32
_BLOCK_RANGES = 1 << 13


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Hash each ``data[start:end]``, falling back to ``xxhash`` for two or more stripes."""
    # Pad by one byte because a range's empty tail may start at the end of the buffer.
    lanes = sliding_uint64(np.pad(data, (0, 1)))
    lengths = ends - starts
    hashes = np.empty(len(starts), np.uint64)
    for block_start in range(0, len(starts), _BLOCK_RANGES):
        block = slice(block_start, block_start + _BLOCK_RANGES)
        hashes[block] = _hash_short_ranges(lanes, starts[block], lengths[block], seed)
    for row in np.flatnonzero(lengths >= 2 * _STRIPE_BYTES):
        hashes[row] = xxhash.xxh64_intdigest(data[starts[row] : ends[row]], seed)
    return hashes


def _hash_short_ranges(
    lanes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    hashes = np.full(len(starts), (seed + _P5) % 2**64, np.uint64)
    rows = np.flatnonzero(lengths >= _STRIPE_BYTES)
    hashes[rows] = _hash_single_stripe(lanes, starts[rows], seed)
    hashes += lengths.view(np.uint64)

    remaining = lengths & (_STRIPE_BYTES - 1)
    positions = starts + (lengths & -_STRIPE_BYTES)
    for offset in (0, 8, 16):
        rows = np.flatnonzero(remaining >= offset + 8)
        hashes[rows] = (
            _rotate_left(hashes[rows] ^ _round(0, lanes[positions[rows] + offset]), 27)
            * _P1
            + _P4
        )

    tail = lanes[starts + (lengths & -8)]
    rows = np.flatnonzero(remaining & 4 > 0)
    hashes[rows] = (
        _rotate_left(hashes[rows] ^ (tail[rows] & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
    )
    tail >>= (8 * (remaining & 4)).view(np.uint64)
    for offset in range(3):
        rows = np.flatnonzero(remaining & 3 > offset)
        hashes[rows] = (
            _rotate_left(hashes[rows] ^ (tail[rows] >> 8 * offset & 0xFF) * _P5, 11)
            * _P1
        )

    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    return hashes ^ hashes >> 32


def _hash_single_stripe(lanes: np.ndarray, starts: np.ndarray, seed: int) -> np.ndarray:
    initial_states = [(seed + offset) % 2**64 for offset in (_P1 + _P2, _P2, 0, -_P1)]
    accumulators = [
        _round(acc, lanes[starts + 8 * lane]) for lane, acc in enumerate(initial_states)
    ]
    hashes = sum(map(_rotate_left, accumulators, (1, 7, 12, 18)))
    for acc in accumulators:
        hashes = (hashes ^ _round(0, acc)) * _P1 + _P4
    return hashes


def _round(acc: int, lanes: np.ndarray) -> np.ndarray:
    return _rotate_left(acc + lanes * _P2, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
