"""Regex matching and redaction of labeled spans. Offsets are in code points; ends are exclusive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchtrace.llm.tables import text_udf

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, base: boolean>>"
SPAN = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "base": pa.bool_()}
)


class Span(NamedTuple):
    """A labeled span. ``base`` is true if it needs no further evidence, false if inferred."""

    kind: str
    start: int
    end: int
    base: bool


class Pattern(NamedTuple):
    """A regex rule whose leftmost non-overlapping matches are filtered by ``accept``.

    ``hint`` is a simple prefilter regex that must match every text with an accepted match. Arrow
    evaluates it in linear time, so few texts need to be processed in Python.
    """

    kind: str
    expression: str
    hint: str
    accept: Callable[[regex.Match], bool] = bool
    group: int = 0
    base: bool = True


def matches(texts: pa.Array, patterns: Sequence[Pattern]) -> list[list[Span]]:
    """Return the matched spans for each text, ordered by pattern and then by start offset."""
    span_lists = [[] for _ in range(len(texts))]
    for pattern in patterns:
        compiled = regex.compile(pattern.expression, regex.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.hint)
        ).to_pylist():
            span_lists[row] += [
                Span(pattern.kind, *match.span(pattern.group), pattern.base)
                for match in compiled.finditer(texts[row].as_py())
                if pattern.accept(match)
            ]
    return span_lists


def redact_spans(text_col: str = "text", spans_col: str = "spans") -> Column:
    """Replace each span with its kind, such as ``[EMAIL]``. Overlapping spans are merged."""
    return text_udf(_redact_batch, "string")(F.make_valid_utf8(text_col), spans_col)


def _redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    results = []
    for text, spans in zip(texts.to_pylist(), span_lists.to_pylist(), strict=True):
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        results.append(text and "".join([*parts, text[cursor:]]))
    return pa.array(results, pa.string())
