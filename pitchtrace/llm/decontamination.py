"""Detect benchmark contamination in a corpus using a prefix-filtered set similarity join.

A *window* is a run of consecutive words from a benchmark item, represented as a set of positional
shingles. Substituting one word changes at most ``SHINGLE_WORDS`` shingles, so a document can only
match a window if it contains one of the window's few rarest shingles, its *prefix*. For an exact
match, the prefix is the single rarest shingle (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). The steps are:

1. Count the benchmark's shingles across all documents and select each window's prefix.
2. Join the documents' shingles to the prefixes.
3. Drop candidates where the document is too short or the window would extend out of bounds.
4. Verify each candidate by comparing the window with the document's words at that position.

Texts are scanned but never shuffled. A bounded-size Bloom filter prunes nearly all non-matching
shingles before the shuffles and does not affect the result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchtrace.llm.arrays import flat_bytes, list_array, iter_batch_slices
from pitchtrace.llm.tables import (
    UDF_BATCH_BYTES,
    document_key,
    coalesce_empty_array,
    text_udf,
    join_results,
)
from pitchtrace.llm.words import Words, byte_class, in_class, to_ascii_lowercase
from pitchtrace.operators.joins import join_lookup
from pitchtrace.workspace import stage

# Word characters after ASCII lowercasing: digits, a-z and all non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 3
MAX_FILTER_CELLS = 1 << 21

_WORD_BYTES = byte_class(WORD.encode())
_FILTER_SHIFTS = (40, 46, 52, 58)
_PROBE = pa.struct(
    {
        "shingle": pa.int64(),
        "position": pa.int64(),
        "lead": pa.int64(),
        "context": pa.binary(),
    }
)
_SCAN_TYPE = "n_words long, probes array<struct<shingle: long, position: long, lead: long, context: binary>>"


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    max_substitutions: int = 0,
) -> DataFrame:
    """Find runs of ``window_words`` words from benchmark items (``item_id, text``) in documents.

    A shorter item forms a single window. Up to ``max_substitutions`` words per window may differ,
    capped so that at least one shingle is guaranteed to remain intact. Adds these columns:

    - ``n_words``: the word count. Null document and item texts have no words.
    - ``hits``: the sorted word ranges (``start``, exclusive ``end``) of all matches.
    - ``n_hit``: the number of words covered by those ranges.
    - ``item_ids``: distinct ids, sorted as strings. Items with a null id match but are not listed.
    """
    texts = documents.select("doc_id", "text")
    windows = stage(_build_window_shingles(items, window_words), "windows")
    prefixes = stage(
        _select_prefix_shingles(
            windows, _count_shingle_frequencies(texts, windows), max_substitutions
        ),
        "prefixes",
    )

    extract_probes = partial(
        _extract_probes, wanted=ShingleFilter.of(prefixes), window_words=window_words
    )
    scanned = texts.select(
        document_key().alias("key"),
        text_udf(extract_probes, _SCAN_TYPE)("text").alias("scan"),
    )
    scanned = stage(scanned.select("key", "scan.*"), "probes")
    probes = scanned.select("key", "n_words", F.inline("probes"))

    start = F.col("position") - F.col("offset")
    end = start + F.col("size")
    context = F.regexp_extract_all(F.col("context").cast("string"), F.lit(WORD), 0)
    passage = F.slice(
        context, (F.col("lead") - F.col("offset") + 1).cast("int"), F.col("size")
    )
    word_matches = F.zip_with(passage, F.split("window", " "), F.equal_null)
    match_count = F.size(F.array_remove(word_matches, False))
    hit = F.struct(start.alias("start"), end.alias("end"))
    in_bounds = (F.col("offset") <= F.col("lead")) & (end <= F.col("n_words"))
    document_hits = (
        join_lookup(probes, prefixes, ["shingle"], spread_by="key", long_text="window")
        .filter(F.when(in_bounds, match_count >= F.col("size") - F.col("changes")))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(hit)).alias("hits"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    results = (
        scanned.select("key", "n_words").distinct().join(document_hits, "key", "left")
    )
    results = results.withColumns(
        {name: coalesce_empty_array(name) for name in ("hits", "item_ids")}
    )
    return join_results(
        documents, results.withColumn("n_hit", _interval_union_length(F.col("hits")))
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    max_substitutions: int = 0,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, preserving the input schema."""
    rows = documents.select("doc_id", "text", F.struct("*").alias("row"))
    annotated = find_contamination(rows, items, window_words, max_substitutions)
    return annotated.filter("n_hit = 0").select("row.*")


@dataclass(frozen=True)
class ShingleFilter:
    """A Bloom filter of at most ``MAX_FILTER_CELLS`` longs, and the shingle lengths in use."""

    cells: np.ndarray
    lengths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> ShingleFilter:
        length = F.least("size", F.lit(SHINGLE_WORDS))
        count, lengths = shingles.agg(F.count("*"), F.collect_set(length)).first()
        cells = np.zeros(min(2 << count.bit_length(), MAX_FILTER_CELLS), np.uint64)
        bit_masks = [
            F.expr(f"shiftleft(1L, int((shingle >> {shift}) & 63))")
            for shift in _FILTER_SHIFTS
        ]
        cell_bits = (
            shingles.groupBy(F.col("shingle").bitwiseAND(len(cells) - 1).alias("cell"))
            .agg(F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), bit_masks)).alias("bits"))
            .toArrow()
        )
        cells[cell_bits["cell"].to_numpy()] = (
            cell_bits["bits"].to_numpy().view(np.uint64)
        )
        return cls(cells, sorted(lengths))

    def passing(
        self, data: np.ndarray, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length with the start indices and hashes of shingles that pass the filter."""
        hashes = words.hashes(data)
        for length in self.lengths:
            starts, shingles = words.ngrams(hashes, length)
            cells = self.cells[shingles.view(np.int64) & (len(self.cells) - 1)]
            for shift in _FILTER_SHIFTS:
                passed = np.flatnonzero(
                    (cells >> (shingles >> shift & 63) & 1).astype(bool)
                )
                starts = starts[passed]
                shingles = shingles[passed]
                cells = cells[passed]
            yield length, starts, shingles.view(np.int64)


def _words(texts: pa.Array) -> tuple[np.ndarray, Words]:
    data, offsets = flat_bytes(texts)
    data = to_ascii_lowercase(data)
    return data, Words.find(in_class(data, _WORD_BYTES), offsets)


def _build_window_shingles(items: DataFrame, window_words: int) -> DataFrame:
    """Return one row per ``shingle`` of each item's distinct windows, with its word ``offset``."""
    windows_udf = text_udf(
        partial(_window_texts, window_words=window_words), "array<binary>"
    )
    windows = items.select(
        F.col("item_id").cast("string"), F.explode(windows_udf("text")).alias("window")
    ).distinct()
    text = F.col("window").cast("string")
    return windows.select(
        "item_id",
        text.alias("window"),
        F.size(F.split(text, " ")).alias("size"),
        F.posexplode(text_udf(_shingles, "array<long>")("window")).alias(
            "offset", "shingle"
        ),
    )


def _window_texts(texts: pa.Array, window_words: int) -> pa.Array:
    windows = []
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        words = re.findall(WORD.encode(), text.lower())
        starts = range(max(len(words) - window_words + 1, 1)) if words else ()
        windows.append(
            [b" ".join(words[start : start + window_words]) for start in starts]
        )
    return pa.array(windows, pa.list_(pa.binary()))


def _shingles(windows: pa.Array) -> pa.Array:
    """Return each window's shingle hashes. A window shorter than a shingle is hashed whole."""
    data, words = _words(windows)
    hashes = words.hashes(data)
    shingle_lengths = np.minimum(np.diff(words.offsets), SHINGLE_WORDS)
    shingles = np.zeros(len(hashes), np.uint64)
    is_start = np.zeros(len(hashes), bool)
    for length in np.unique(shingle_lengths):
        starts, ngrams = words.ngrams(hashes, length)
        length_mask = shingle_lengths[words.texts()[starts]] == length
        shingles[starts[length_mask]], is_start[starts[length_mask]] = (
            ngrams[length_mask],
            True,
        )
    offsets = np.searchsorted(np.flatnonzero(is_start), words.offsets)
    return list_array(shingles[is_start].view(np.int64), offsets)


def _count_shingle_frequencies(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Count corpus occurrences of the windows' shingles, omitting those that never occur."""
    bloom_filter = ShingleFilter.of(windows)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = [np.empty(0, np.int64)]
            for chunk in iter_batch_slices(
                np.diff(flat_bytes(batch["text"])[1]), UDF_BATCH_BYTES
            ):
                candidates += [
                    hashes
                    for *_, hashes in bloom_filter.passing(
                        *_words(batch["text"][chunk])
                    )
                ]
            batch_counts = np.unique(np.concatenate(candidates), return_counts=True)
            yield pa.record_batch(list(batch_counts), names=["shingle", "frequency"])

    counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, frequency long"
    )
    totals = counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
    return stage(totals, "frequencies")


def _select_prefix_shingles(
    windows: DataFrame, frequencies: DataFrame, max_substitutions: int
) -> DataFrame:
    """Select each window's prefix shingles, excluding those absent from the corpus."""
    substitution_limit = F.floor(
        F.greatest(F.col("size") - SHINGLE_WORDS, F.lit(0)) / SHINGLE_WORDS
    )
    rarest_first = Window.partitionBy("item_id", "window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    return (
        windows.join(frequencies, "shingle", "left")
        .withColumn("changes", F.least(F.lit(max_substitutions), substitution_limit))
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter(F.col("rank") <= F.col("changes") * SHINGLE_WORDS + 1)
        .filter(F.col("frequency").isNotNull())
        .drop("rank", "frequency")
    )


def _extract_probes(
    texts: pa.Array, wanted: ShingleFilter, window_words: int
) -> pa.Array:
    """Extract each text's candidate prefix shingles, with enough context to verify any window.

    ``lead`` is the number of words in ``context`` that precede the shingle.
    """
    data, words = _words(texts)
    probes = [[] for _ in range(len(texts))]
    for length, starts, shingles in wanted.passing(data, words):
        padding = window_words - length if length == SHINGLE_WORDS else 0
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        context_starts = np.maximum(starts - padding, words.offsets[rows])
        context_ends = np.minimum(starts + length + padding, words.offsets[rows + 1])
        contexts = map(
            slice, words.starts[context_starts], words.ends[context_ends - 1]
        )
        candidates = zip(
            rows,
            shingles,
            starts - words.offsets[rows],
            starts - context_starts,
            contexts,
            strict=True,
        )
        for row, shingle, position, context_offset, context in candidates:
            probes[row].append(
                (shingle, position, context_offset, data[context].tobytes())
            )
    columns = [pa.array(np.diff(words.offsets)), pa.array(probes, pa.list_(_PROBE))]
    return pa.StructArray.from_arrays(columns, ["n_words", "probes"])


def _interval_union_length(hits: Column) -> Column:
    """Return the total length of the union of intervals, which must be sorted by start."""

    def make_state(count: Column, end: Column) -> Column:
        return F.struct(
            count.cast("long").alias("count"), end.cast("long").alias("end")
        )

    def merge_interval(acc: Column, hit: Column) -> Column:
        end = F.greatest(acc["end"], hit["end"])
        return make_state(
            acc["count"] + end - F.greatest(acc["end"], hit["start"]), end
        )

    return F.aggregate(hits, make_state(F.lit(0), F.lit(0)), merge_interval)["count"]
