"""Brute-force reference implementations of each report. Rows are (id, text) tuples."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import cycle
from pathlib import Path

import xxhash
from tokenizers import Tokenizer


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def nulls_last(value) -> tuple:
    return (1,) if value is None else (0, value)


def flag_removed_bytes(rows: list[tuple], window: int) -> list[list[bool]]:
    first_doc_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        data = utf8(text)
        for start in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[start : start + window], doc_id)
    flags = []
    for doc_id, text in rows:
        data = utf8(text)
        flags.append([False] * len(data))
        for start in range(len(data) - window + 1):
            if first_doc_by_window[data[start : start + window]] != doc_id:
                flags[-1][start : start + window] = [True] * window
    return flags


def find_repeated_passages(rows: list[tuple], window: int = 50) -> list[tuple]:
    report = []
    for (doc_id, text), mask in zip(
        rows, flag_removed_bytes(rows, window), strict=True
    ):
        deduped = bytes(
            byte for byte, removed in zip(utf8(text), mask, strict=True) if not removed
        )
        n_spans = len(re.findall(b"\1+", bytes(mask)))
        report.append((doc_id, len(mask), sum(mask), n_spans, sha256(deduped)))
    return report


def split_benchmark_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower()))


def compute_benchmark_overlap(
    rows: list[tuple], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := split_benchmark_words(text):
            for start in range(max(len(words) - ngram_size + 1, 1)):
                item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    report = []
    for doc_id, text in rows:
        words = split_benchmark_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        ids_csv = ",".join(sorted(map(str, matched_ids)))
        report.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                sha256(ids_csv.encode()),
                bool(hit_positions),
            )
        )
    return report


def is_luhn_valid(digits: str) -> bool:
    doubled = (
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, "".join(doubled))) % 10 == 0


def find_personal_data_spans(rows: list[tuple]) -> list[tuple]:
    def extract_digits(match: re.Match) -> str:
        return re.sub("[^0-9]", "", match[0])

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: all(float(octet) <= 255 for octet in m[0].split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return _build_span_report(rows, detectors, by_start=False)


def find_secret_spans(rows: list[tuple]) -> list[tuple]:
    key_pattern = r"(?ai)(password|passwd|secret|token|api_?key)"
    detectors = {
        "assign": (
            key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            lambda m: len(m[2]) >= 6,
        ),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    return _build_span_report(rows, detectors, by_start=True)


def _build_span_report(
    rows: list[tuple], detectors: dict, by_start: bool
) -> list[tuple]:
    report = []
    for doc_id, text in rows:
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in detectors.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match)
        ]
        spans.sort(key=lambda span: span[1] * by_start)
        counts = Counter(kind for kind, *_ in spans)
        spans_csv = ",".join(":".join(map(str, span)) for span in spans)
        report.append(
            (doc_id, *(counts[kind] for kind in detectors), sha256(spans_csv.encode()))
        )
    return report


def compute_mix_targets(
    sizes: dict[str | None, int], volume: float = 1.5, max_epochs: float = 2
) -> dict:
    weights = dict(zip(sorted(sizes, key=nulls_last), cycle([5, 2, 1]), strict=False))
    capped = {}
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        scale = (volume * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        over_cap = [
            source
            for source, weight in uncapped.items()
            if weight * scale > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= {source: float(max_epochs * sizes[source]) for source in over_cap}
    return capped


def find_nearest_embeddings(
    rows: list[tuple], query_stride: int = 50, k: int = 5
) -> list[tuple]:
    vectors = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    report = []
    for query_id, query in {row for row in vectors if row[0] % query_stride == 0}:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        report += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return report


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", utf8(text).lower())
    starts = range(max(len(words) - 3, 1)) if words else ()
    hashes = Counter(
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts
    )
    bit_counts = [
        sum(n for value, n in hashes.items() if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(starts))


def cluster_fingerprints(
    fingerprints: set[int], max_distance: int = 4
) -> list[set[int]]:
    groups, unvisited = [], set(fingerprints)
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbours = {
                other
                for other in unvisited
                if ((other ^ member) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            group += neighbours
        groups.append(set(group))
    return groups


def find_near_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    ids_by_fingerprint = defaultdict(list)
    for doc_id, text in rows:
        ids_by_fingerprint[fingerprint(text)].append(doc_id)
    report = []
    for group in cluster_fingerprints(set(ids_by_fingerprint)):
        min_id = min(
            (doc_id for fp in group for doc_id in ids_by_fingerprint[fp]),
            key=nulls_last,
        )
        report += [
            (doc_id, f"{fp:016x}", min_id)
            for fp in group
            for doc_id in ids_by_fingerprint[fp]
        ]
    return report


def extract_archived_pages(rows: list[tuple]) -> list[tuple]:
    first_id_by_payload, report = {}, []
    for page_id, html in sorted(rows, key=lambda row: nulls_last(row[0])):
        original_id = first_id_by_payload.setdefault(utf8(html), page_id)
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(utf8(html)).digest()).decode()
        report.append((page_id, len(utf8(html)), digest, *record_fields))
    return report


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        unsigned_hash = (
            42 if row[1] is None else xxhash.xxh64_intdigest(utf8(row[1]), 42)
        )
        return nulls_last(row[0]), unsigned_hash ^ 1 << 63

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    offset = 0
    report = []
    for doc_id, text in sorted(rows, key=sort_key):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        report.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    return report
