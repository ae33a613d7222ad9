"""Detect secrets in text and link related credential parts by proximity.

The *base* kinds ``assign``, ``access`` and ``hex`` are always reported. A username, host address,
short password or high-entropy string is not enough evidence on its own. Each match is therefore
assigned a role, and secrets are interval-joined to nearby identifiers and endpoints in the same
*scope*: a paragraph or a config file section. Weak matches are reported only in these cases:

- a ``password`` linked to an identifier or an endpoint;
- a ``random`` string linked to an identifier, since endpoints often appear next to harmless tokens;
- an ``identifier`` or ``endpoint`` linked to a reported secret.

Only match positions are shuffled, never the texts or the secrets.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.llm.arrays import sizes_to_offsets
from pitchtrace.llm.spans import SPAN, Pattern, Span, matches
from pitchtrace.llm.tables import (
    document_key,
    coalesce_empty_array,
    text_udf,
    join_results,
)
from pitchtrace.workspace import stage

MIN_ENTROPY_BITS_PER_CHARACTER = 3.8

# Regex fragments for credential parts in config files, connection strings and URLs.
_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_PASSWORD_NAMES = (
    "pass(?:word|wd|phrase)?|pwd|(?:access|account|secret|private)[_-]?key"
)
_USER_NAMES = (
    "user(?:[_ ]?(?:name|id))?|uid|login|(?:client|app|key|account)[_-]?(?:s?id|name)"
)
_HOST_NAMES = "host(?:name)?|server|endpoint"
_VALUE = r"""([^\s"',;&<>]+)"""
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*+(?::[0-9]+)?"
_USER_INFO = r"://([^\s:/@]+):([^\s:/@]+)@"
_ANY_VALUE = re.compile(rf"""[:=]\x20*("[^"\n]*"|'[^'\n]*'|{_VALUE})""")
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n|---)")


def _has_high_entropy(match) -> bool:
    text = match[0]
    if not all(
        re.search(char_class, text) for char_class in ("[0-9]", "[A-Z]", "[a-z]")
    ):
        return False
    probabilities = [count / len(text) for count in Counter(text).values()]
    return (
        -sum(p * math.log2(p) for p in probabilities) >= MIN_ENTROPY_BITS_PER_CHARACTER
    )


def _weak_pattern(
    kind: str, regex: str, hint: str, group: int = 0, accept: Callable = bool
) -> Pattern:
    return Pattern(kind, regex, hint, accept, group, base=False)


def _setting_pattern(kind: str, key_regex: str, value_regex: str) -> Pattern:
    """Build a weak pattern that captures the value of a setting whose key matches ``key_regex``."""
    prefix = f"(?i:{key_regex}){_ASSIGNMENT_OPERATOR}"
    return _weak_pattern(
        kind, f"(?<![A-Za-z0-9]){prefix}{value_regex}", prefix, group=1
    )


_SECRET_ASSIGNMENT = f"(?i:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}"
BASE_PATTERNS = (
    Pattern(
        "assign",
        _SECRET_ASSIGNMENT + r"([A-Za-z0-9+/_.=-]+)",
        _SECRET_ASSIGNMENT,
        lambda m: len(m[1]) >= 6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{16,}", "AKIA"),
    Pattern("hex", r"[0-9a-f]{24,}", r"[0-9a-f]{24}"),
)
WEAK_PATTERNS = (
    _weak_pattern("identifier", _USER_INFO, "://", group=1),
    _weak_pattern("password", _USER_INFO, "://", group=2),
    _weak_pattern("endpoint", rf"://(?:[^\s/@]++@)?({_HOST})", "://", group=1),
    _setting_pattern("identifier", _USER_NAMES, _VALUE),
    _setting_pattern("password", _PASSWORD_NAMES, _VALUE),
    _setting_pattern("endpoint", _HOST_NAMES, f"({_HOST})(?!://)"),
    _weak_pattern("identifier", r"\bASIA[A-Z0-9]{16}\b", "ASIA[A-Z0-9]{16}"),
    _weak_pattern(
        "random",
        r"[A-Za-z0-9+/_-]{24,}=?=?",
        r"[A-Za-z0-9+/_-]{24}",
        accept=_has_high_entropy,
    ),
)
ROLES = {
    "assign": "secret",
    "access": "identifier",
    "hex": "secret",
    "password": "secret",
    "random": "secret",
    "identifier": "identifier",
    "endpoint": "endpoint",
}
KINDS = tuple(ROLES)

_POSITION_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_PART_TYPE = pa.struct(
    {"span": SPAN, "role": pa.string(), "scope": pa.int64(), "place": _POSITION_TYPE}
)
_PARTS_TYPE = (
    "array<struct<span: struct<kind: string, start: long, end: long, base: boolean>,"
    " role: string, scope: long, place: struct<start: long, end: long>>>"
)


def find_secrets(documents: DataFrame, max_gap: int = 256) -> DataFrame:
    """Scan each full text and add the detected ``spans`` and the ``credentials`` they form.

    Parts are linked if they share a scope and are at most ``max_gap`` characters apart. Each match
    or config value counts as one character, so a long value does not separate related parts.
    A credential is a ``secret`` with its linked ``identifiers`` and ``endpoints``. Null and empty
    texts have no spans or credentials, and duplicate rows get identical results.
    """
    parts_col = text_udf(_extract_credential_parts, _PARTS_TYPE)(
        F.make_valid_utf8("text")
    )
    parts = stage(
        documents.select(document_key().alias("key"), F.inline(parts_col)).distinct(),
        "parts",
    )
    credentials = _link_credential_parts(parts, max_gap)

    part_spans = F.concat(F.array("secret"), "identifiers", "endpoints")
    credential = F.struct("secret", "identifiers", "endpoints").alias("credential")
    linked_spans = credentials.select(
        "key", F.explode(part_spans).alias("span"), credential
    )
    base_spans = parts.filter("span.base").select("key", "span")
    reported_spans = linked_spans.unionByName(base_spans, allowMissingColumns=True)
    results = reported_spans.groupBy("key").agg(
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.collect_set("credential")).alias("credentials"),
    )
    joined = join_results(documents, results)
    return joined.withColumns(
        {name: coalesce_empty_array(name) for name in ("spans", "credentials")}
    )


def _link_credential_parts(parts: DataFrame, max_gap: int) -> DataFrame:
    """Return secrets with the required identifiers or endpoints, using a binned interval join.

    Matches of one kind have distinct start positions, so ``max_gap`` bounds their count per bin.
    """

    def explode_bins(df: DataFrame, alias: str, padding: int) -> DataFrame:
        bounds = F.col("place.start") - padding, F.col("place.end") + padding
        bins = F.explode(
            F.sequence(*(F.floor(bound / max(max_gap, 1)) for bound in bounds))
        )
        part = F.struct("span", "role", "place").alias(alias)
        return df.select("key", "scope", bins.alias("bin"), part)

    def collect_spans(role: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col("other.role") == role, F.col("other.span")))
        )

    secrets = explode_bins(parts.filter("role = 'secret'"), "own", max_gap)
    non_secrets = explode_bins(parts.filter("role != 'secret'"), "other", 0)
    left = F.col("own.place")
    right = F.col("other.place")
    gap = F.greatest(left["start"], right["start"]) - F.least(left["end"], right["end"])
    return (
        secrets.join(non_secrets, ["key", "scope", "bin"])
        .filter(gap.between(0, max_gap))
        .groupBy("key", F.col("own.span").alias("secret"))
        .agg(
            collect_spans("identifier").alias("identifiers"),
            collect_spans("endpoint").alias("endpoints"),
        )
        .filter((F.col("secret.kind") != "random") | (F.size("identifiers") > 0))
    )


def _extract_credential_parts(texts: pa.Array) -> pa.Array:
    spans_by_row = matches(texts, BASE_PATTERNS + WEAK_PATTERNS)
    parts = [
        _assign_scopes(texts[row].as_py(), spans) if spans else []
        for row, spans in enumerate(spans_by_row)
    ]
    return pa.array(parts, pa.list_(_PART_TYPE))


def _assign_scopes(
    text: str, spans: list[Span]
) -> list[tuple[Span, str, int, tuple[int, int]]]:
    """Attach a role, scope and position to each span. Drop weak spans overlapping accepted ones."""
    scope_breaks = [match.start() for match in _SCOPE_BREAK.finditer(text)]
    covered, accepted_spans = bytearray(len(text)), []
    for span in spans:
        if span.base or 1 not in covered[span.start : span.end]:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            accepted_spans.append(span)
    return [
        (span, ROLES[span.kind], bisect_right(scope_breaks, span.start), position)
        for span, position in zip(
            accepted_spans, _normalize_positions(text, accepted_spans), strict=True
        )
    ]


def _normalize_positions(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Return span start and end offsets, counting each span and config value as one character."""
    span_ranges = [(span.start, span.end) for span in spans]
    collapsed_ranges = span_ranges + [
        match.span(1) for match in _ANY_VALUE.finditer(text)
    ]
    is_counted = np.ones(len(text), bool)
    for start, end in collapsed_ranges:
        is_counted[start:end] = False
    is_counted[[start for start, _ in collapsed_ranges]] = True
    offsets = sizes_to_offsets(is_counted)
    return [(int(offsets[start]), int(offsets[end])) for start, end in span_ranges]
