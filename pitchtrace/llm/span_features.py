"""Candidate span generation and span-level feature extraction for PII detection.

A token is an alphanumeric run or a single punctuation character. Every span of at most
``MAX_TOKENS`` tokens within one line is a candidate. Features cover the span's overall shape,
content counts, checksum validity, boundary tokens and surrounding context.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa

from pitchtrace.llm.arrays import MULTIPLIERS, flat_bytes, sizes_to_offsets, mix64
from pitchtrace.llm.semi_crf import Lattice, SemiCrf
from pitchtrace.llm.words import Words, byte_class, in_class, to_ascii_lowercase

MAX_TOKENS = 16
FEATURE_BITS = 17

# Keywords with dedicated token classes: honorifics, street types and spelled-out symbols.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Mlle", "Sr", "Sra")
STREETS = (
    "Street",
    "Road",
    "Avenue",
    "Lane",
    "Drive",
    "Boulevard",
    "Square",
    "Rd",
    "Ave",
    "Blvd",
)
_KEYWORDS = (TITLES, STREETS, ("at", "AT"), ("dot", "DOT"))

# Punctuation uses its ASCII code as its class ID, so the other classes start at 128.
_LOWER, _CAPITALISED, _UPPER, _NUMBER, _HEX, _MIXED, _TITLE, _STREET, _AT, _DOT = range(
    128, 138
)
_DOUBLED_DIGIT = np.array([sum(divmod(2 * digit, 10)) for digit in range(10)])
_LATTICE_CANDIDATES = 1 << 15
_STARTS_AT_ONCE = 1 << 14
_LENGTHS = np.arange(1, MAX_TOKENS + 1)[:, None]
_FORM, _CONTENTS, _OPENING, _CLOSING = range(4)

_VISIBLE = byte_class(rb"\S")
_ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")
_DIGIT = byte_class(rb"[0-9]")
_NOT_HEX = byte_class(rb"[^0-9a-f]")


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (sum(values[::2]) + _DOUBLED_DIGIT[values[1::2]].sum()) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


class Tokens:
    """A tokenized batch of texts, with prefix sums for computing span features."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = flat_bytes(texts)
        visible = in_class(data, _VISIBLE)
        alphanumeric = in_class(data, _ALPHANUMERIC)
        words = Words.find(
            visible.view(np.uint8) + alphanumeric, offsets, visible & ~alphanumeric
        )
        self._data = data
        self._words = words
        self._text = words.texts()
        self._text_offsets = offsets
        self._continuations = np.flatnonzero(data & 0xC0 == 0x80)

        digit_pos = np.flatnonzero(in_class(data, _DIGIT))
        self._digits = np.searchsorted(digit_pos, np.append(words.starts, len(data)))
        values = data[digit_pos] - ord("0")
        odd = np.arange(len(digit_pos)) % 2
        self._luhn = np.stack(
            [
                sizes_to_offsets(
                    np.where(odd == parity, _DOUBLED_DIGIT[values], values)
                )
                for parity in (0, 1)
            ]
        )

        self._class = _classify_tokens(data, words, np.diff(self._digits))
        self._word = words.hashes(to_ascii_lowercase(data))
        self._line = (
            np.searchsorted(np.flatnonzero(data == ord("\n")), words.starts)
            + self._text
        )
        self._glued = np.append(False, words.starts[1:] == words.ends[:-1])[
            : len(self._text)
        ]
        size = np.where(
            np.diff(self._digits) > 0, np.minimum(words.ends - words.starts, 40), 0
        )
        self._shape = self._class + 256 * size

        self._powers = np.cumprod(np.full(len(self._text), MULTIPLIERS[0]))
        self._sums = {
            "fine": self._rolling(2 * self._shape + self._glued),
            "coarse": self._rolling(2 * self._class + self._glued),
            "gaps": sizes_to_offsets(~self._glued),
            "ats": sizes_to_offsets(np.isin(self._class, [ord("@"), _AT])),
            "dots": sizes_to_offsets(np.isin(self._class, [ord("."), _DOT])),
            "colons": sizes_to_offsets(self._class == ord(":")),
            "words": sizes_to_offsets(
                np.isin(self._class, [_LOWER, _CAPITALISED, _UPPER, _MIXED])
            ),
        }

    def lattices(self, crf: SemiCrf | None = None) -> Iterator[Lattice]:
        """Yield all candidate spans in batches of bounded size.

        If ``crf`` is given, prune candidates that its weights rule out of any optimal segmentation.
        """
        for batch_start in range(0, len(self._text), _STARTS_AT_ONCE):
            starts = np.arange(
                batch_start, min(batch_start + _STARTS_AT_ONCE, len(self._text))
            )
            mask = starts + _LENGTHS <= np.searchsorted(
                self._line, self._line[starts], "right"
            )
            if crf is not None:
                mask &= self._may_contend(starts, crf)
            candidates = np.flatnonzero(mask.T)
            for offset in range(0, len(candidates), _LATTICE_CANDIDATES):
                chunk = candidates[offset : offset + _LATTICE_CANDIDATES]
                start = batch_start + chunk // MAX_TOKENS
                length = chunk % MAX_TOKENS + 1
                text_idx = self._text[start]
                features = self._features(start, start + length)
                yield Lattice(
                    text_idx, start - self._words.offsets[text_idx], length, features
                )

    def code_points(
        self, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text token ranges to code point ranges."""
        first = self._words.offsets[text_idx]
        byte_offsets = [self._text_offsets[text_idx], self._words.starts[first + start]]
        byte_offsets = np.stack([*byte_offsets, self._words.ends[first + end - 1]])
        origin, start, end = byte_offsets - np.searchsorted(
            self._continuations, byte_offsets
        )
        return start - origin, end - origin

    def _rolling(self, symbols: np.ndarray) -> np.ndarray:
        """Return rolling-hash prefix sums for hashing any range of ``symbols`` in O(1)."""
        return np.append(np.uint64(0), np.cumsum(mix64(symbols) * self._powers[::-1]))

    def _may_contend(self, starts: np.ndarray, crf: SemiCrf) -> np.ndarray:
        """Return a (length, start token) mask of spans whose score has a positive upper bound.

        Boundary features are scored once per token, and content features once per distinct content
        key. Checksum and overall shape features are assumed to take their best-case values.
        """
        tokens = np.arange(starts[0], min(starts[-1] + MAX_TOKENS, len(self._text)))
        keys = [row[: len(starts)] for row in self._content_keys(tokens)]
        offsets = sizes_to_offsets([len(row) for row in keys])
        encoded = pa.array(np.concatenate(keys)).dictionary_encode()
        key_ids = encoded.indices.to_numpy()
        example = np.empty(len(encoded.dictionary), np.int64)
        example[key_ids] = np.arange(len(key_ids))
        length = np.searchsorted(offsets, example, "right")
        start = starts[example - offsets[length - 1]]
        checks = product((False, True), repeat=2)
        scores = [
            crf.summed(self._contents(start, start + length, *flags))
            for flags in checks
        ]
        content_bounds = np.max(scores, axis=0) + crf.headroom(unknown_features=2)

        start_scores, end_scores = (
            [crf.summed(feature_fn(tokens, is_long)) for is_long in (False, True)]
            for feature_fn in (self._opening, self._closing)
        )
        mask = np.zeros((MAX_TOKENS, len(starts)), bool)
        for last_offset, row in enumerate(np.split(key_ids, offsets[1:-1])):
            bound = content_bounds.take(row, axis=0)
            bound += start_scores[last_offset >= 2][: len(row)]
            bound += end_scores[last_offset >= 2][last_offset : last_offset + len(row)]
            mask[last_offset, np.flatnonzero(bound > 0) // bound.shape[1]] = True
        return mask

    def _content_keys(self, tokens: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per span length, keys that losslessly pack all span data ``_contents`` reads."""
        counts = np.minimum(self._digits[tokens + 1] - self._digits[tokens], 30)
        for name in ("words", "ats", "dots", "colons"):
            sums = self._sums[name]
            counts = counts * (MAX_TOKENS + 1) + sums[tokens + 1] - sums[tokens]
        # The low 28 bits hold the first and last token shapes, followed by the gap count.
        shape = self._shape[tokens]
        counts = counts * MAX_TOKENS
        key = (counts << 28) + (shape << 14)
        step = (counts + ~self._glued[tokens]) << 28
        for last_offset in range(min(MAX_TOKENS, len(tokens))):
            yield key + shape[last_offset:]
            key = key[:-1] + step[last_offset + 1 :]

    def _features(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        low, high = self._digits[start], self._digits[end]
        luhn = (self._luhn[high % 2, high] - self._luhn[high % 2, low]) % 10 == 0
        groups = [
            self._form(start, end),
            self._contents(start, end, luhn, self._is_iban(start, end)),
            self._opening(start, end - start > 2),
            self._closing(end - 1, end - start > 2),
        ]
        return np.hstack(groups)

    def _form(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        def hash_tail(name: str) -> np.ndarray:
            return (self._sums[name][end] - self._sums[name][start + 1]) * self._powers[
                start
            ]

        templates = [
            (self._shape[start], hash_tail("fine")),
            (self._class[start], hash_tail("coarse")),
        ]
        return _hash_features(_FORM, templates)

    def _contents(
        self,
        start: np.ndarray,
        end: np.ndarray,
        luhn: np.ndarray | bool,
        iban: np.ndarray | bool,
    ) -> np.ndarray:
        def count(name: str, limit: int, skip: int = 0) -> np.ndarray:
            return np.minimum(
                self._sums[name][end] - self._sums[name][start + skip], limit
            )

        digits = np.minimum(self._digits[end] - self._digits[start], 30)
        words = count("words", 6)
        gaps = count("gaps", 6, skip=1)
        at_signs = count("ats", 2)
        templates = [
            (np.zeros_like(start),),
            (digits, words),
            (luhn & (digits >= 13) & (digits <= 19), digits >= 13, words > 0),
            (iban & (digits >= 10),),
            (at_signs, count("dots", 4), words),
            (count("colons", 8), words > 0, gaps > 0),
            (self._shape[start], self._shape[end - 1]),
            (self._class[start], self._class[end - 1], gaps),
        ]
        return _hash_features(_CONTENTS, templates)

    def _opening(self, first: np.ndarray, is_long: np.ndarray | bool) -> np.ndarray:
        def class_at(step: int) -> np.ndarray:
            return self._beside(self._class, first, step)

        prev_class = class_at(-1)
        no_gap = self._glued[first] & (prev_class > 0)
        templates = [
            (self._class[first], class_at(1), class_at(2), is_long),
            (prev_class, no_gap, no_gap * class_at(-2)),
            (self._beside(self._word, first, -1 - (prev_class < _LOWER)),),
        ]
        return _hash_features(_OPENING, templates)

    def _closing(self, last: np.ndarray, is_long: np.ndarray | bool) -> np.ndarray:
        def class_at(step: int) -> np.ndarray:
            return self._beside(self._class, last, step)

        next_class = class_at(1)
        no_gap = self._beside(self._glued, last, 1)
        templates = [
            (self._class[last], class_at(-1), class_at(-2), is_long),
            (
                next_class,
                no_gap,
                no_gap * self._beside(self._glued, last, 2) * (class_at(2) >= _LOWER),
            ),
            (self._class[last], next_class),
        ]
        return _hash_features(_CLOSING, templates)

    def _beside(
        self, values: np.ndarray, token: np.ndarray, step: np.ndarray | int
    ) -> np.ndarray:
        """Return the values at ``token + step``, or zero where that is outside the token's line."""
        idx = token + step
        clipped = np.clip(idx, 0, len(values) - 1)
        return values[clipped] * (
            (clipped == idx) & (self._line[clipped] == self._line[token])
        )

    def _is_iban(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        valid = np.zeros(len(start), bool)
        low = self._words.starts[start]
        high = self._words.ends[end - 1]
        eligible = (self._class[start] == _MIXED) & (
            self._digits[end] - self._digits[start] >= 10
        )
        for row in np.flatnonzero(eligible & (high - low <= 42)):
            iban = self._data[low[row] : high[row]].tobytes().replace(b" ", b"")
            if re.fullmatch(rb"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", iban):
                valid[row] = iban_remainder(iban.decode()) == 1
        return valid


def _hash_features(group: int, templates: list[tuple]) -> np.ndarray:
    """Return hashed feature indices, with one column per template in the feature group."""
    features = np.empty((len(templates[0][0]), len(templates)), np.int32)
    for template_idx, parts in enumerate(templates):
        hashes = np.full(len(features), (group << 8) + template_idx + 1, np.uint64)
        for part in parts:
            hashes = hashes * MULTIPLIERS[1] + np.asarray(part, np.uint64)
        features[:, template_idx] = mix64(hashes) >> (64 - FEATURE_BITS)
    return features


def _classify_tokens(
    data: np.ndarray, words: Words, digit_counts: np.ndarray
) -> np.ndarray:
    def is_upper(positions: np.ndarray) -> np.ndarray:
        """Check for A-Z or a UTF-8 encoded Latin-1 uppercase letter at each position."""
        byte = data[positions]
        next_byte = data[np.minimum(positions + 1, len(data) - 1)]
        return (byte >= ord("A")) & (byte <= ord("Z")) | (byte == 0xC3) & (
            next_byte < 0x9F
        )

    lengths = words.ends - words.starts
    non_hex_sums = sizes_to_offsets(in_class(data, _NOT_HEX))
    is_hex = non_hex_sums[words.ends] == non_hex_sums[words.starts]
    follows_colon = (data[words.starts - 1] == ord(":")) & (words.starts > 0)
    choices = [
        (
            ~in_class(data[words.starts], _ALPHANUMERIC),
            data[words.starts].astype(np.int64),
        ),
        (digit_counts == lengths, _NUMBER),
        (is_hex & ((digit_counts > 0) | follows_colon), _HEX),
        (digit_counts > 0, _MIXED),
        (is_upper(words.starts) & is_upper(words.ends - 1), _UPPER),
        (is_upper(words.starts), _CAPITALISED),
    ]
    classes = np.select(*zip(*choices, strict=True), _LOWER)
    hashes = words.hashes(data)
    for keyword_class, keywords in enumerate(_KEYWORDS, _TITLE):
        keyword_bytes, offsets = flat_bytes(pa.array(keywords))
        keyword_hashes = Words(offsets[:-1], offsets[1:], offsets).hashes(keyword_bytes)
        classes[np.isin(hashes, keyword_hashes)] = keyword_class
    return classes
