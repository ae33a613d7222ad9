"""Exact substring deduplication across documents, using partitioned suffix arrays.

The suffix array of a corpus does not fit on one machine. Suffixes that share their first ``window``
bytes have the same minimizer in that window, so suffixes are partitioned by minimizer and sorted
per task (see ``segments`` and ``suffix_sort``). Adjacent sorted suffixes that share a full window
are duplicates, and every occurrence outside the earliest document is removed.

Three techniques limit skew and task size:

- Frequent segments are collapsed to their earliest occurrence, both before and after the shuffle.
- A first pass detects hot minimizers, which occur in very many documents. Their windows are
  partitioned individually, by the hash of the full window.
- Minimizers are processed in sequential ``waves``, so only one wave's shuffle is on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace.llm.arrays import (
    binary_array,
    flat_bytes,
    flat_values,
    list_array,
    sizes_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
    mix64,
    iter_batch_slices,
)
from pitchtrace.llm.segments import (
    LOCATION_DTYPE,
    Segments,
    pack_locations,
    unpack_locations,
)
from pitchtrace.llm.suffix_sort import sort_suffixes
from pitchtrace.llm.tables import coalesce_empty_array, text_udf
from pitchtrace.workspace import get_shuffle_partitions, stage_and_clean_shuffle

ANCHOR_BYTES = 20
BUCKET_TEXT_BYTES = 4 << 20
CHUNK_BYTES = 4 << 20
MIN_COPIES_TO_COLLAPSE = 4
HOT_KEY_DOCUMENTS = 1000
MAX_CELLS = 1 << 28

_CELLS_PER_BUCKET = 64
_LOAD_UNIT = 64
_SORT_SUFFIXES = 1 << 15
_MAX_ID = 2**63 - 1
_PACKET_SCHEMA = "bucket int, head binary, text binary"
_SPAN_SCHEMA = "doc long, variant long, span long"
_DEDUP_RESULT_TYPE = "kept binary, removed array<struct<start: long, end: long>>"


def deduplicate_substrings(
    documents: DataFrame, window: int = 50, waves: int = 2
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller ID.

    Adds ``kept``, the remaining UTF-8 bytes, and ``removed``, the maximal removed byte ranges
    (``start``, exclusive ``end``). A range can split a multibyte character, so ``kept`` is binary.
    Duplicates are detected on the original input and never cross document boundaries. Null text is
    treated as empty. Rows with the same ID are not deduplicated against each other, and a null ID
    is treated as the largest.

    Shuffle data totals about 2.4 times the text size, with one wave on disk at a time. Each wave
    scans the corpus once.
    """
    if window < 1 or waves < 1:
        raise ValueError("window and waves must be positive")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    num_rows, num_ids, text_bytes = documents.agg(
        F.count("*"), F.count_distinct(doc_id), F.sum(F.octet_length("text"))
    ).first()
    variant = F.lit(0).cast("long") if num_rows == num_ids else F.xxhash64("text")
    texts = documents.select(doc_id.alias("doc"), variant.alias("variant"), "text")
    if num_rows != num_ids:
        texts = stage_and_clean_shuffle(
            texts.dropDuplicates(["doc", "variant"]), "distinct-texts"
        )

    num_buckets = math.ceil((text_bytes or 0) / waves / BUCKET_TEXT_BYTES)
    partitioner = _WindowPartitioner(
        window,
        waves,
        max(num_buckets, 2 * get_shuffle_partitions(documents.sparkSession)),
    )
    partitioner = partitioner.aware_of_hot_cells(texts)

    def find_duplicates(wave: int) -> DataFrame:
        def search_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_to_span_batch, _find_bucket_duplicates(batches, window))

        packets = texts.mapInArrow(partial(partitioner.deal, wave), _PACKET_SCHEMA)
        grouped = packets.repartitionById(partitioner.buckets, "bucket").groupBy(
            "bucket"
        )
        return stage_and_clean_shuffle(
            grouped.applyInArrow(search_bucket, _SPAN_SCHEMA), "repeats"
        )

    spans = reduce(DataFrame.unionByName, map(find_duplicates, range(waves)))
    spans = spans.groupBy("doc", "variant").agg(F.collect_list("span").alias("spans"))
    duplicates = stage_and_clean_shuffle(
        spans.select(F.struct("*").alias("removed")), "spans"
    )

    join_condition = (doc_id == F.col("removed.doc")) & (
        variant == F.col("removed.variant")
    )
    return (
        documents.drop("kept", "removed")
        .join(duplicates.hint("shuffle_hash"), join_condition, "left")
        .withColumn(
            "removed",
            text_udf(_remove_spans, _DEDUP_RESULT_TYPE)(
                "text", coalesce_empty_array("removed.spans")
            ),
        )
        .withColumns(
            {"kept": F.col("removed.kept"), "removed": F.col("removed.removed")}
        )
    )


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns windows to buckets. Keys hash to cells, and ``hot`` is a bitmap of skewed cells."""

    window: int
    waves: int
    buckets: int
    hot: np.ndarray | None = None

    def aware_of_hot_cells(self, texts: DataFrame) -> _WindowPartitioner:
        """Return a copy that marks cells as hot if their estimated load exceeds half a bucket."""
        loads = texts.mapInArrow(self._count, "cell long, load long")
        loads = stage_and_clean_shuffle(
            loads.groupBy("cell").agg(F.sum("load").alias("load")), "loads"
        )
        total_load = loads.agg(F.sum("load")).first()[0] or 0
        threshold = max(total_load / (2 * self.waves * self.buckets), HOT_KEY_DOCUMENTS)
        cells = loads.filter(F.col("load") > threshold).toArrow()["cell"].to_numpy()
        hot_bitmap = np.zeros(self._cells() // 8, np.uint8)
        np.bitwise_or.at(hot_bitmap, cells >> 3, (1 << (cells & 7)).astype(np.uint8))
        return replace(self, hot=hot_bitmap)

    def deal(
        self, wave: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, self.window):
            segments, duplicates = _collapse_duplicate_segments(
                chunk.cut(self.window, self._anchor(), (wave, self.waves))
            )
            cells = self._cell_of(segments.keys)
            is_hot = (self.hot[cells >> 3] >> (cells & 7) & 1).astype(bool)
            yield self._packets(segments, np.flatnonzero(~is_hot), duplicates)

            hot_rows = np.flatnonzero(is_hot)
            for part in iter_batch_slices(
                segments.places["length"][hot_rows], CHUNK_BYTES // self.window
            ):
                windows, duplicates = _collapse_duplicate_segments(
                    segments.take(hot_rows[part]).cut(self.window, self.window)
                )
                yield self._packets(windows, np.arange(len(windows)), duplicates)

    def _anchor(self) -> int:
        return min(ANCHOR_BYTES, (self.window + 1) // 2)

    def _cells(self) -> int:
        return min(_CELLS_PER_BUCKET * self.waves * self.buckets, MAX_CELLS)

    def _cell_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 32).view(np.int64) % self._cells()

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Estimate the key count per cell. A key repeated within a document counts once.

        One in ``_LOAD_UNIT`` (document, key) pairs is sampled and weighted by ``_LOAD_UNIT`` to
        keep the output small. The estimates affect only partitioning, never the result.
        """
        for chunk in _iter_chunks(batches, self.window):
            runs = chunk.runs(self.window, self._anchor())
            doc_hashes = mix64(chunk.places["doc"] ^ chunk.places["variant"])
            pair_hashes = mix64(runs.keys ^ doc_hashes[runs.parents])
            sampled = np.flatnonzero(pair_hashes % _LOAD_UNIT == 0)
            sampled = sampled[np.unique(pair_hashes[sampled], return_index=True)[1]]
            cells, counts = np.unique(
                self._cell_of(runs.keys[sampled]), return_counts=True
            )
            yield pa.record_batch({"cell": cells, "load": counts * _LOAD_UNIT})

    def _packets(
        self, segments: Segments, rows: np.ndarray, duplicates: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize ``rows`` as one packet per bucket, plus a text-less one for ``duplicates``."""
        bucket_ids = (segments.keys[rows] >> 32).view(np.int64) % self.buckets
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        runs = run_offsets(bucket_ids[order])
        compressor = zstandard.ZstdCompressor(level=1)
        packets = [
            (
                bucket_ids[order[start]],
                *segments.take(rows[order[start:stop]]).pack(compressor),
            )
            for start, stop in zip(runs[:-1], runs[1:], strict=True)
        ]
        if len(duplicates):
            arbitrary_bucket = (
                int(mix64(duplicates["doc"] ^ duplicates["start"])[0]) % self.buckets
            )
            packets.append((arbitrary_bucket, pack_locations(duplicates), None))
        packet_type = pa.struct(
            {"bucket": pa.int32(), "head": pa.binary(), "text": pa.binary()}
        )
        return pa.RecordBatch.from_struct_array(pa.array(packets, packet_type))


def _iter_chunks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Segments]:
    """Yield texts in chunks of ``CHUNK_BYTES``, splitting longer texts into overlapping chunks."""
    for batch in batches:
        data, offsets = flat_bytes(batch["text"])
        for part in iter_batch_slices(np.diff(offsets), CHUNK_BYTES):
            part_offsets = offsets[part.start : part.stop + 1]
            for start in range(part_offsets[0], part_offsets[-1], CHUNK_BYTES):
                ends = np.clip(part_offsets, start, start + CHUNK_BYTES + window - 1)
                locations = np.zeros(len(part_offsets) - 1, LOCATION_DTYPE)
                locations["doc"], locations["variant"] = (
                    batch["doc"][part],
                    batch["variant"][part],
                )
                locations["start"], locations["length"] = start - part_offsets[
                    0
                ], np.diff(ends)
                yield Segments(
                    locations,
                    np.zeros(len(locations), np.uint64),
                    binary_array(data, ends),
                )


def _collapse_duplicate_segments(segments: Segments) -> tuple[Segments, np.ndarray]:
    """Drop duplicates of frequent segments in later documents, since they need no sorting.

    Returns the remaining segments and the locations of the dropped duplicates.
    """
    order = np.argsort(segments.keys)
    sizes = np.diff(run_offsets(segments.keys[order]))
    frequent = order[np.repeat(sizes > MIN_COPIES_TO_COLLAPSE, sizes)]
    if not len(frequent):
        return segments, segments.places[:0]
    text_ids = segments.texts.take(frequent).dictionary_encode().indices.to_numpy()
    doc_ids = segments.places["doc"][frequent]
    min_ids = np.full(len(frequent), _MAX_ID)
    np.minimum.at(min_ids, text_ids, doc_ids)
    is_duplicate = np.zeros(len(segments), bool)
    is_duplicate[frequent] = doc_ids > min_ids[text_ids]
    return segments.take(np.flatnonzero(~is_duplicate)), segments.places[is_duplicate]


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[np.ndarray]:
    """Yield the locations of all duplicates in one bucket's packets."""
    segments = Segments.unpack([])
    for batch in batches:
        packets = list(
            zip(batch["head"].to_pylist(), batch["text"].to_pylist(), strict=True)
        )
        yield from (
            unpack_locations(header) for header, text in packets if text is None
        )
        incoming = Segments.unpack(
            packet for packet in packets if packet[1] is not None
        )
        segments, duplicates = _collapse_duplicate_segments(
            Segments.concatenated([segments, incoming]) if segments else incoming
        )
        yield duplicates

    # Skip keys that occur in only one document, as they cannot have cross-document duplicates.
    order = np.argsort(segments.keys)
    runs = run_offsets(segments.keys[order])
    doc_ids = segments.places["doc"][order]
    is_shared = np.minimum.reduceat(doc_ids, runs[:-1]) < np.maximum.reduceat(
        doc_ids, runs[:-1]
    )
    order = order[np.repeat(is_shared, np.diff(runs))]

    runs = run_offsets(segments.keys[order])
    suffixes_per_key = np.diff(
        sizes_to_offsets(segments.places["length"][order] - window + 1)[runs]
    )
    for part in iter_batch_slices(suffixes_per_key, _SORT_SUFFIXES):
        rows = order[runs[part.start] : runs[part.stop]]
        yield _find_duplicate_runs(segments.take(rows), suffixes_per_key[part], window)


def _find_duplicate_runs(
    segments: Segments, suffixes_per_key: np.ndarray, window: int
) -> np.ndarray:
    """Sort suffixes per key and return runs of windows that also occur in an earlier document."""
    data, offsets = flat_bytes(segments.texts)
    segment_idx = parent_indices(np.diff(offsets))
    starts = ranges(offsets[:-1], np.diff(offsets) - window + 1)
    suffixes, tied = sort_suffixes(data, starts, suffixes_per_key, window)

    doc_ids = segments.places["doc"][segment_idx[suffixes]]
    group_starts = np.flatnonzero(~tied)
    min_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_starts),
        np.diff(group_starts, append=len(doc_ids)),
    )
    duplicates = np.sort(suffixes[doc_ids > min_ids])

    runs = run_offsets(
        duplicates + segment_idx[duplicates] - np.arange(len(duplicates))
    )
    run_starts = duplicates[runs[:-1]]
    locations = segments.places.take(segment_idx[run_starts])
    locations["start"] += run_starts - offsets[segment_idx[run_starts]]
    locations["length"] = np.diff(runs) + window - 1
    return locations


def _to_span_batch(places: np.ndarray) -> pa.RecordBatch:
    """Build a batch whose ``span`` packs the start (high 32 bits) and length (low 32 bits)."""
    spans = places["start"].astype(np.int64) << 32 | places["length"]
    return pa.record_batch(
        {"doc": places["doc"], "variant": places["variant"], "span": spans}
    )


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    (data, offsets), (spans, span_offsets) = flat_bytes(texts), flat_values(span_lists)
    text_idx = parent_indices(np.diff(span_offsets))
    order = np.argsort(offsets[text_idx] + (spans >> 32))
    starts = offsets[text_idx] + (spans[order] >> 32)
    max_ends = np.maximum.accumulate(starts + (spans[order] & 0xFFFFFFFF))

    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    starts = starts[is_boundary[:-1]]
    ends = max_ends[is_boundary[1:]]
    text_idx = text_idx[is_boundary[:-1]]
    removed_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    removed = pa.StructArray.from_arrays(
        [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
    )

    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    kept = binary_array(
        data[keep_mask], offsets - sizes_to_offsets(ends - starts)[removed_offsets]
    )
    columns = [kept.cast(pa.binary()), list_array(removed, removed_offsets)]
    return pa.StructArray.from_arrays(columns, ["kept", "removed"])
