"""Batch text encoding with a ``tokenizers`` vocabulary and a cache of encoded pieces.

A byte-level BPE never merges across pre-tokenizer boundaries. Texts are split into pieces at those
boundaries, the library encodes only the pieces missing from the task's cache, and the token ids are
concatenated. The result matches encoding the whole text and is several times faster. Other
tokenizer types receive unsplit texts.
"""

from __future__ import annotations

import json
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pitchtrace.llm.arrays import binary_array, flat_bytes, iter_batch_slices
from pitchtrace.llm.words import byte_class, in_class

MAX_CACHED_PIECES = 600_000
MAX_CACHED_PIECE_BYTES = 64

_CALL_BYTES = 1 << 12
_LETTER = byte_class(rb"[A-Za-z]")
_OTHER_ASCII = byte_class(rb"[^A-Za-z\x80-\xff]")
_SPACE = byte_class(rb"\s")
_VISIBLE_ASCII = byte_class(rb"[!-~]")
# The last two UTF-8 bytes of each multibyte character that a regex engine may treat as whitespace.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code).encode()[-2:], "big")
    for code in range(0x80, 0x3001)
    if chr(code).isspace() or code in (0x180E, 0x200B)
]


class Encoder:
    """Encodes texts as token ids without adding special tokens, padding or truncating."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        config = json.loads(definition)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._by_piece = _uses_gpt2_pretokenizer(config)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. Null texts are treated as empty."""
        data, text_offsets = flat_bytes(texts)
        boundaries = (
            self._cuts(data, text_offsets)
            if self._by_piece
            else np.unique(text_offsets)
        )
        pieces = binary_array(data, boundaries).dictionary_encode()
        encoded = self._recalled(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, offsets = flat_bytes(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        return (
            ids.view(np.uint32),
            offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find split offsets where letters end or whitespace begins, except inside added tokens."""
        is_space = in_class(data, _SPACE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            in_class(data, _LETTER)[:-1] & in_class(data, _OTHER_ASCII)[1:]
        )
        is_boundary[1:-1] |= in_class(data, _VISIBLE_ASCII)[:-1] & is_space[1:]
        after_multibyte = np.flatnonzero((data[:-1] >= 0x80) & is_space[1:]) + 1
        suffixes = (
            data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
        )
        is_boundary[after_multibyte[~np.isin(suffixes, _WIDE_SPACE_ENDS)]] = True

        text = data.tobytes()
        for token in self._added:
            pos = -1
            while (pos := text.find(token, pos + 1)) >= 0:
                is_boundary[pos + 1 : pos + len(token)] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _recalled(self, pieces: list[bytes]) -> list[bytes]:
        """Look up the token ids of distinct pieces, encoding any cache misses.

        Entries are never evicted, because frequent pieces tend to appear early.
        """
        encoded = list(map(self._known.get, pieces))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        uncached_pieces = [pieces[i] for i in miss_indices]
        for i, ids in zip(miss_indices, self._encoded(uncached_pieces), strict=True):
            encoded[i] = ids
        cacheable = (
            i for i in miss_indices if len(pieces[i]) <= MAX_CACHED_PIECE_BYTES
        )
        free_slots = MAX_CACHED_PIECES - len(self._known)
        self._known.update(
            (pieces[i], encoded[i]) for i in islice(cacheable, free_slots)
        )
        return encoded

    def _encoded(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces in batches, with one tokenizer call per batch."""
        encoded_batches = []
        for batch_slice in iter_batch_slices(
            np.fromiter(map(len, pieces), np.int64), _CALL_BYTES
        ):
            words = [piece.decode() for piece in pieces[batch_slice]]
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.uint32).view(np.uint8)
            offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            encoded_batches.append(
                binary_array(ids, offsets).to_numpy(zero_copy_only=False)
            )
        return list(chain.from_iterable(encoded_batches))


def _uses_gpt2_pretokenizer(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
