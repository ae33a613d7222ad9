"""Store token ids as fixed-length sequences in Arrow stream files that a trainer can memory-map.

Documents are concatenated in ``doc_id`` order, each followed by an end-of-document token
(``end_id``). Each row is one sequence, with these columns:

- ``input_ids``: a fixed-size list of uint16, or of uint32 if the vocabulary needs it;
- ``mask``: a fixed-size list of booleans, false only for the padding at the end of a file;
- ``doc_ids`` and ``doc_ends``: the ids and end offsets of the documents that end in this sequence.
  ``end_id`` may also occur as an ordinary token, so it cannot be used to find document boundaries.

Each task writes one ``doc_id`` range to one file. All batches in a file have the same number of
rows, except possibly the last.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.llm import task_files
from pitchtrace.llm.arrays import (
    binary_array,
    flat_bytes,
    flat_values,
    list_array,
    parent_indices,
    iter_batch_slices,
)
from pitchtrace.llm.tables import with_prefix_sums
from pitchtrace.llm.tokenizing import Encoder
from pitchtrace.workspace import qualify_uri, setting

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
FILE_TEXT_BYTES = 72 << 20
BATCH_TOKENS = 1 << 19

_ENCODE_BYTES = 2 << 20


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize documents into a new ``folder``; return a ``file, n_documents, n_tokens`` manifest.

    The tokenizer is read on the driver, by default from ``TOKENIZER_DIR``. Texts are not truncated.
    A null text is treated as empty and produces only ``end_id``. Every row is a document: null ids
    sort last, and duplicate ids are ordered by text hash. Other columns are ignored. Empty input
    produces no files.
    """
    spark = documents.sparkSession
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = path.read_text(encoding="utf-8")

    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_files = max(
        math.ceil(text_bytes / FILE_TEXT_BYTES), spark.sparkContext.defaultParallelism
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_documents = (
        documents.select(F.col("doc_id").cast("long"), "text")
        # Use the source partition id as the final tiebreaker to reduce skew from duplicate rows.
        .repartitionByRange(num_files, *sort_keys, F.spark_partition_id())
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", F.make_valid_utf8("text"))
    )
    uri = task_files.create_output_folder(spark, folder)
    write = partial(_write_file, uri, definition, end_id, sequence_length)
    manifest = sorted_documents.mapInArrow(
        write, "file string, n_documents long, n_tokens long"
    )
    # Limit the Arrow batch size to leave memory for the encoder's piece cache.
    with setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(4 * _ENCODE_BYTES)
    ):
        return task_files.commit_manifest(manifest, folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files written by ``write_tokens``, returning one row per document.

    Each row has ``doc_id``, the global token offset ``start``, ``n_tokens`` and the token ``ids``
    as little-endian unsigned 32-bit integers. ``end_id`` is included; padding is not.
    """
    files = with_prefix_sums(
        task_files.manifest(spark, folder), [F.col("file")], start=F.col("n_tokens")
    )
    uri = qualify_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with task_files.open_file(uri, entry["file"]) as stream:
                yield from _unpack_documents(pa.ipc.open_stream(stream), entry["start"])

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return task_files.repartition_by_file(files).mapInArrow(read_partition, schema)


class TokenFile:
    """Zero-copy random access to the sequences in a local file, without prefetching."""

    def __init__(self, path: str | Path) -> None:
        self._batches = list(pa.ipc.open_stream(pa.memory_map(str(path))))
        self._length = sum(map(len, self._batches))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and mask as views of the memory-mapped file."""
        batch_index, row = divmod(range(self._length)[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return batch["input_ids"][row].values.to_numpy(), batch["mask"][row].values


@dataclass(frozen=True)
class _BatchLayout:
    length: int
    id_type: type
    end_id: int

    def schema(self) -> pa.Schema:
        fields = {
            "input_ids": pa.list_(pa.from_numpy_dtype(self.id_type), self.length),
            "mask": pa.list_(pa.bool_(), self.length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
        return pa.schema(fields, metadata={"end_id": str(self.end_id)})

    def batch(
        self, ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray
    ) -> pa.RecordBatch:
        num_rows = -(-len(ids) // self.length)
        padded = np.full(num_rows * self.length, self.end_id, self.id_type)
        padded[: len(ids)] = ids
        mask = np.zeros(len(padded), bool)
        mask[: len(ids)] = True
        list_offsets = np.searchsorted(
            doc_ends, np.arange(num_rows + 1) * self.length, "right"
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(padded, self.length),
            pa.FixedSizeListArray.from_arrays(mask, self.length),
            list_array(doc_ids, list_offsets),
            list_array(
                ((doc_ends - 1) % self.length + 1).astype(np.int32), list_offsets
            ),
        ]
        return pa.record_batch(columns, schema=self.schema())


def _write_file(
    folder_uri: str,
    definition: str,
    end_id: int,
    length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = Encoder(definition)
    fits_uint16 = max(end_id, encoder.largest_id) < 1 << 16
    layout = _BatchLayout(length, np.uint16 if fits_uint16 else np.uint32, end_id)
    name = task_files.task_file_name(".arrows")
    num_docs = 0
    num_tokens = 0
    with (
        task_files.create(folder_uri, name) as file,
        pa.ipc.new_stream(file, layout.schema()) as writer,
    ):
        for batch in _pack_sequences(chain([first_batch], batches), encoder, layout):
            writer.write_batch(batch)
            num_docs += len(batch["doc_ids"].values)
            num_tokens += batch["mask"].values.true_count
    yield pa.record_batch(
        {"file": [name], "n_documents": [num_docs], "n_tokens": [num_tokens]}
    )


def _pack_sequences(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, layout: _BatchLayout
) -> Iterator[pa.RecordBatch]:
    capacity = max(BATCH_TOKENS // layout.length, 1) * layout.length
    ids = np.empty(0, np.uint32)
    doc_ids = pa.array([], pa.int64())
    ends = np.empty(0, np.int64)
    end_id = np.array([layout.end_id], np.uint32)
    for batch in batches:
        for batch_slice in iter_batch_slices(
            np.diff(flat_bytes(batch["text"])[1]), _ENCODE_BYTES
        ):
            new_ids, offsets = encoder.encode(batch["text"][batch_slice])
            ends = np.concatenate(
                [ends, len(ids) + offsets[1:] + np.arange(1, len(offsets))]
            )
            terminated_docs = (
                (document, end_id) for document in np.split(new_ids, offsets[1:-1])
            )
            ids = np.concatenate([ids, *chain.from_iterable(terminated_docs)])
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"][batch_slice]])
            while len(ids) >= capacity:
                num_docs = np.searchsorted(ends, capacity, "right")
                yield layout.batch(ids[:capacity], doc_ids[:num_docs], ends[:num_docs])
                ids = ids[capacity:]
                doc_ids = doc_ids[num_docs:]
                ends = ends[num_docs:] - capacity
    if len(ids):
        yield layout.batch(ids, doc_ids, ends)


def _unpack_documents(
    batches: Iterator[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    ids = np.empty(0, "<u4")
    for batch in batches:
        ends, list_offsets = flat_values(batch["doc_ends"])
        ends = (
            len(ids)
            + ends
            + parent_indices(np.diff(list_offsets)) * batch["input_ids"].type.list_size
        )
        unpadded = batch["input_ids"].flatten()[: batch["mask"].flatten().true_count]
        ids = np.concatenate([ids, unpadded.to_numpy()], dtype="<u4")
        offsets = np.concatenate([[0], ends])
        columns = {
            "doc_id": batch["doc_ids"].flatten(),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": binary_array(ids.view(np.uint8), 4 * offsets).cast(pa.binary()),
        }
        yield pa.record_batch(columns)
        ids = ids[offsets[-1] :]
        start = start + offsets[-1]
