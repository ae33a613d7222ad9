"""Detect PII in text using regex patterns and a semi-Markov conditional random field.

The patterns match the standard formats of four PII kinds, producing the *base* spans. The model
scores whole candidate segments and predicts boundaries and kinds jointly. It adds what the patterns
miss: obfuscated email addresses, national phone numbers, IPv6 addresses, shorter card numbers, bank
accounts, social security numbers, names with a title, and street addresses.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace.llm.semi_crf import OUTSIDE, Lattice, SemiCrf
from pitchtrace.llm.span_features import FEATURE_BITS, Tokens, passes_luhn
from pitchtrace.llm.spans import SPAN, SPANS_TYPE, Pattern, Span, matches
from pitchtrace.llm.tables import bounded_sample, text_udf
from pitchtrace.llm.training import fit_and_average_shards

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "name", "address")
SHARD_BYTES = 64 << 10
BATCH_EXAMPLES = 16

_LABELS = len(KINDS) + 1


def _digits(match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip_address(match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match) -> bool:
    return 16 <= len(digits := _digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match) -> bool:
    return 8 <= len(_digits(match)) <= 15


# A match can only start at the beginning of a run of its leading characters or at the end of the
# previous match. Anchoring there gives the same results and keeps the search linear on long runs.
_MAILBOX = r"[A-Za-z0-9._%+-]"
_DOMAIN = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
BASE_PATTERNS = (
    Pattern("email", rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_DOMAIN}", "@"),
    Pattern(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]+\.[0-9]",
        _is_ip_address,
    ),
    Pattern("card", r"[0-9](?:[\x20-]?[0-9])++", r"(?:[0-9][ -]?){16}", _is_card),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _is_phone),
)


@dataclass(frozen=True)
class PersonalDataModel:
    crf: SemiCrf

    @classmethod
    def fit(cls, examples: DataFrame, max_examples: int = 100_000) -> PersonalDataModel:
        """Train on at most ``max_examples`` sentences, each with a ``text`` and labeled ``spans``.

        A span has a ``kind`` from ``KINDS``, a ``start`` and an ``end``. Spans that are not
        candidate segments (see ``span_features``) cannot be learned and are ignored. With no
        training examples, the model returns only the base spans.
        """
        sample = bounded_sample(examples.select("text", "spans"), max_examples, "text")
        num_weights = ((1 << FEATURE_BITS) + _LABELS) * _LABELS
        weights = fit_and_average_shards(sample, _fit_shard, num_weights, SHARD_BYTES)
        return cls(SemiCrf(weights.reshape(-1, _LABELS).astype(np.float32)))

    def tag(self, documents: DataFrame) -> DataFrame:
        """Add the ``spans`` found in each full text, sorted by kind and start, without a shuffle.

        Base spans are always kept. A predicted span is added unless it is fully covered by base
        spans or overlaps a base span of the same kind. Null and empty texts have no spans.
        """
        spans = text_udf(self.spans, SPANS_TYPE)(F.make_valid_utf8("text"))
        return documents.withColumn("spans", spans)

    def spans(self, texts: pa.Array) -> pa.Array:
        spans_by_row = matches(texts, BASE_PATTERNS)
        for row, predicted_spans in self.decode(texts).items():
            spans_by_row[row] += _filter_new_spans(spans_by_row[row], predicted_spans)
            spans_by_row[row].sort(
                key=lambda span: (KINDS.index(span.kind), span.start)
            )
        return pa.array(spans_by_row, pa.list_(SPAN))

    def decode(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return the entity spans of the highest-scoring segmentation, keyed by row index."""
        tokens = Tokens(texts)
        candidates_by_row = defaultdict(list)
        for lattice in tokens.lattices(self.crf):
            for row, *candidate in self.crf.contenders(lattice):
                candidates_by_row[row].append(tuple(candidate))

        decoded = {}
        for row, candidates in candidates_by_row.items():
            token_starts, token_ends, labels = (
                np.array(self.crf.best_path(candidates), np.int64).reshape(-1, 3).T
            )
            starts, ends = tokens.code_points(
                np.full(len(token_starts), row), token_starts, token_ends
            )
            decoded[row] = [
                Span(KINDS[label - 1], int(start), int(end), base=False)
                for label, start, end in zip(labels, starts, ends, strict=True)
            ]
        return decoded


def _filter_new_spans(
    base_spans: list[Span], predicted_spans: list[Span]
) -> list[Span]:
    """Drop predicted spans that are fully covered by base spans or overlap one of the same kind."""
    kind_masks = np.zeros(
        max((span.end for span in base_spans + predicted_spans), default=0), np.uint8
    )
    for span in base_spans:
        kind_masks[span.start : span.end] |= 1 << KINDS.index(span.kind)
    return [
        span
        for span in predicted_spans
        if not (coverage := kind_masks[span.start : span.end]).all()
        and not (coverage & 1 << KINDS.index(span.kind)).any()
    ]


def _fit_shard(examples: pa.Table) -> np.ndarray:
    batches = []
    for batch in examples.combine_chunks().to_batches(BATCH_EXAMPLES):
        tokens = Tokens(batch["text"])
        if not (lattices := list(tokens.lattices())):
            continue
        lattice = Lattice(*map(np.concatenate, zip(*lattices, strict=True)))
        true_labels = {
            (row, span["start"], span["end"]): KINDS.index(span["kind"]) + 1
            for row, spans in enumerate(batch["spans"].to_pylist())
            for span in spans or ()
        }
        bounds = tokens.code_points(
            lattice.sequence, lattice.start, lattice.start + lattice.length
        )
        span_keys = zip(
            *(column.tolist() for column in (lattice.sequence, *bounds)), strict=True
        )
        labels = np.array(
            [true_labels.get(span_key, OUTSIDE) for span_key in span_keys], np.int64
        )
        batches.append((lattice, labels))
    return SemiCrf.fit(batches, 1 << FEATURE_BITS, _LABELS).weights.ravel()
