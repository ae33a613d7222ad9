"""Deep-shallow suffix sorting, batched over many suffix arrays.

Multikey quicksort orders the suffixes by their first ``SHALLOW_BYTES``. Remaining ties are resolved
by inserting the suffixes into a blind trie, which stores only branching bit positions, and reading
its leaves in order. Groups too large for a trie are first partitioned further by quicksort (Manzini
and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm", 2004).

Each step is vectorized across all groups with NumPy.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pitchtrace.llm.arrays import sliding_uint64, sizes_to_offsets, ranges

SHALLOW_BYTES = 16
TRIE_SUFFIXES = 16

_HIGH_BYTES = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(9)], np.uint64
)
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group of suffixes by their first ``depth`` bytes.

    ``starts`` holds suffix offsets into ``data``, in groups of the given ``sizes``. Every suffix
    must be at least ``depth`` bytes long. Returns the sorted offsets and a mask of the suffixes
    that share their first ``depth`` bytes with the previous suffix in their group.
    """
    suffixes = starts.copy()
    tied = np.zeros(len(starts), bool)
    start, size, prefix_len = _multikey_quicksort(data, suffixes, sizes, depth)

    is_equal = prefix_len >= depth
    tied[ranges(start[is_equal] + 1, size[is_equal] - 1)] = True
    if not is_equal.all():
        indices = ranges(start[~is_equal], size[~is_equal])
        members = suffixes[indices]
        tails = sliding_window_view(data[SHALLOW_BYTES:], depth - SHALLOW_BYTES)[
            members
        ]
        ranks = _BlindTries(tails, size[~is_equal]).ranks()
        order = np.argsort(ranks, kind="stable")
        suffixes[indices] = members[order]
        tied[indices[1:]] = np.diff(ranks[order]) == 0
    return suffixes, tied


def _multikey_quicksort(
    data: np.ndarray, suffixes: np.ndarray, size: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes in place using 8-byte keys, and return the groups that are still tied.

    The result has three rows: each group's start index, size and common prefix length in bytes.
    """
    all_keys = sliding_uint64(data, ">").astype(np.uint64)
    start = sizes_to_offsets(size)[:-1]
    prefix_len = np.zeros(len(size), np.int64)
    rng, tied_groups = np.random.default_rng(0), []
    while True:
        at_cutoff = (prefix_len >= depth) | (prefix_len >= SHALLOW_BYTES) & (
            size <= TRIE_SUFFIXES
        )
        done = np.flatnonzero((size > 1) & at_cutoff)
        active = np.flatnonzero((size > 1) & ~at_cutoff)
        tied_groups.append([start[done], size[done], prefix_len[done]])
        if not len(active):
            return np.hstack(tied_groups)
        start = start[active]
        size = size[active]
        prefix_len = prefix_len[active]

        indices = ranges(start, size)
        members = suffixes[indices]
        keys = all_keys[members + np.repeat(prefix_len, size)]
        if prefix_len.max() + 8 > depth:
            keys &= np.repeat(_HIGH_BYTES[np.minimum(depth - prefix_len, 8)], size)
        offsets = sizes_to_offsets(size)[:-1]
        pivots = np.repeat(keys[offsets + (rng.random() * size).astype(np.int64)], size)

        num_partitions = 3 * len(size)
        partition = np.repeat(
            np.arange(0, num_partitions, 3, np.min_scalar_type(num_partitions)), size
        )
        partition += keys >= pivots
        partition += keys > pivots
        suffixes[indices] = members[np.argsort(partition, kind="stable")]

        size = np.bincount(partition, minlength=num_partitions)
        start = np.repeat(start - offsets, 3) + sizes_to_offsets(size)[:-1]
        prefix_len = np.repeat(prefix_len, 3)
        prefix_len[1::3] += 8


class _BlindTries:
    """One binary Patricia trie per group of rows in ``strings``.

    Inserting string ``i`` creates leaf ``~i`` and internal node ``i``, whose children are stored in
    links ``2 * i`` and ``2 * i + 1``. A group's first string needs no internal node, so its link
    holds the root.
    """

    def __init__(self, strings: np.ndarray, sizes: np.ndarray) -> None:
        self._strings = strings
        self._heads = sizes_to_offsets(sizes)[:-1]
        self._links = np.empty(2 * len(strings), np.int64)
        self._links[2 * self._heads] = ~self._heads
        self._branch_bit = np.zeros(len(strings), np.int64)
        self._leaf_of = np.arange(len(strings))
        group_starts = self._heads
        for member in range(1, sizes.max()):
            group_starts = group_starts[sizes > member]
            sizes = sizes[sizes > member]
            self._insert(group_starts + member, 2 * group_starts)

    def ranks(self) -> np.ndarray:
        """Return the left-to-right rank of each string's leaf among all leaves."""
        nodes = self._links[2 * self._heads]
        while len(internal := np.flatnonzero(nodes >= 0)):
            links = 2 * nodes[internal]
            indices = internal + np.arange(len(internal))
            nodes = np.repeat(nodes, 1 + (nodes >= 0))
            nodes[indices], nodes[indices + 1] = (
                self._links[links],
                self._links[links + 1],
            )
        ranks = np.empty(len(self._strings), np.int64)
        ranks[~nodes] = np.arange(len(nodes))
        return ranks[self._leaf_of]

    def _insert(self, rows: np.ndarray, roots: np.ndarray) -> None:
        """Descend to a leaf, compare with its string, and branch at the first differing bit."""
        no_limit = np.full(len(rows), 8 * self._strings.shape[1])
        leaf = ~self._links[self._descend(rows, roots, no_limit)]
        byte = (self._strings.take(rows, 0) != self._strings.take(leaf, 0)).argmax(
            axis=1
        )
        diff_bits = self._strings[rows, byte] ^ self._strings[leaf, byte]
        is_duplicate = diff_bits == 0
        self._leaf_of[rows[is_duplicate]] = leaf[is_duplicate]

        rows = rows[~is_duplicate]
        bit = (8 * byte + _LEADING_ZEROS[diff_bits])[~is_duplicate]
        link = self._descend(rows, roots[~is_duplicate], bit)
        side = self._bit(rows, bit)
        self._branch_bit[rows] = bit
        self._links[2 * rows + side], self._links[2 * rows + 1 - side] = (
            ~rows,
            self._links[link],
        )
        self._links[link] = rows

    def _descend(
        self, rows: np.ndarray, links: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Follow each string's bits to the link of a leaf or a node branching at bit >= limit."""
        links, active = links.copy(), np.arange(len(links))
        while len(active := active[self._links[links[active]] >= 0]):
            active = active[
                self._branch_bit[self._links[links[active]]] < limits[active]
            ]
            nodes = self._links[links[active]]
            links[active] = 2 * nodes + self._bit(rows[active], self._branch_bit[nodes])
        return links

    def _bit(self, rows: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._strings[rows, bits >> 3] >> (7 - (bits & 7)) & 1
