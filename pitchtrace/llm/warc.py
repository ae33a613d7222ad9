"""Read and write web pages as WARC 1.1 archives, compressed per record with a Zstandard dictionary.

A ``.warc.zst`` file starts with a skippable frame that holds the dictionary, followed by one frame
per record. This lets a reader start at any record, while shared markup and headers take almost no
space. The layout follows the IIPC's "Zstandard Compression for WARC Files".

Payloads are deduplicated. Only digests are shuffled to find duplicates, and each task then writes
its own partition to one file.
"""

from __future__ import annotations

import base64
import hashlib
import io
import logging
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchtrace.llm import task_files
from pitchtrace.llm.tables import bounded_sample
from pitchtrace.operators.joins import join_lookup
from pitchtrace.workspace import qualify_uri, stage

logger = logging.getLogger(__name__)

# Constants defined by the Zstandard and WARC formats.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

NO_URL = "about:blank"
DICTIONARY_BYTES = 110 << 10
SAMPLE_RECORD_BYTES = 16 << 10

_BATCH_BYTES = 4 << 20
_BATCH_PAGES = 256
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    sample_size: int = 1000,
    level: int = 3,
) -> DataFrame:
    """Archive ``page_id, url, html`` in a new ``folder``; return its ``file, n_records, n_bytes``.

    For duplicate payloads of at least ``min_revisit_bytes``, the page with the smallest id becomes
    a response record and the rest become revisit records. Null ids sort last, the URL breaks ties,
    and rows that match in all three columns produce identical records. Null html is treated as
    empty, a null URL becomes ``NO_URL``, and other columns are ignored. Records are timestamped
    with ``captured_at``, which defaults to the current time.

    The dictionary is trained on at most ``sample_size`` records. If there are too few to train it,
    the dictionary frame is omitted, as the format allows. Empty input produces no files.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit(NO_URL)).cast("binary").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    dictionary = _train_dictionary(df, date, sample_size, level)

    # Deduplicate on SHA-256, because the SHA-1 digest stored in the records has known collisions.
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    precedence = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    originals = (
        df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min(precedence).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .selectExpr(
            "content", "first.page_id AS original_id", "first.url AS original_url"
        )
    )
    originals = stage(originals, "originals")
    df = join_lookup(
        df, originals, ["content"], "left", spread_by="url", long_text="original_url"
    )

    uri = task_files.create_output_folder(pages.sparkSession, folder)
    write = partial(_write_file, uri, dictionary, date, level)
    manifest = df.drop("content").mapInArrow(
        write, "file string, n_records long, n_bytes long"
    )
    return task_files.commit_manifest(manifest, folder)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records written by ``write_warc``, failing if a response does not match its digest.

    Each row has ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page id, for
    revisits), and the ``payload_bytes`` and base32 SHA-1 ``payload_digest`` of the full payload.
    ``payload`` is null for revisits, and for all records if ``payloads`` is false.
    """
    uri = qualify_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with task_files.open_file(uri, name) as file:
                rows, buffered_bytes = [], 0
                for headers, block in records(file):
                    rows.append(_record_to_row(headers, block, payloads))
                    if (buffered_bytes := buffered_bytes + len(block)) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = task_files.repartition_by_file(task_files.manifest(spark, folder))
    return files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record in an open ``.warc.zst`` file."""
    magic, size = struct.unpack("<II", file.read(8))
    dictionary = None
    if magic == DICTIONARY_FRAME:
        content = file.read(size)
        if content.startswith(zstandard.FRAME_HEADER):
            content = zstandard.decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    else:
        file.seek(0)
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        file, read_across_frames=True
    )
    stream = io.BufferedReader(reader)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        headers = _read_headers(stream)
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers['WARC-Record-ID']} is cut off")
        yield headers, block


def _train_dictionary(
    df: DataFrame, date: str, sample_size: int, level: int
) -> bytes | None:
    prefixes = {
        name: F.substring(name, 1, SAMPLE_RECORD_BYTES) for name in ("url", "payload")
    }
    sampled_pages = bounded_sample(
        df.withColumns(prefixes), sample_size, "page_id", "url"
    )
    samples = [
        _serialize_record(page, date) for page in sampled_pages.toArrow().to_pylist()
    ]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError as error:
        logger.warning(
            "writing without a dictionary, from %d records: %s", len(samples), error
        )
        return None


def _write_file(
    folder_uri: str,
    dictionary: bytes | None,
    date: str,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)
    name = task_files.task_file_name(".warc.zst")
    num_records = 0
    with task_files.create(folder_uri, name) as file:
        if dictionary:
            content = zstandard.compress(dictionary)
            file.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        for batch in chain([first_batch], batches):
            for start in range(0, len(batch), _BATCH_PAGES):
                for page in batch[start : start + _BATCH_PAGES].to_pylist():
                    file.write(compressor.compress(_serialize_record(page, date)))
            num_records += len(batch)
        num_bytes = file.tell()
    yield pa.record_batch(
        {"file": [name], "n_records": [num_records], "n_bytes": [num_bytes]}
    )


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = _digest(page["payload"])
    page_key = page["page_id"], page["url"]
    original_key = page.get("original_id"), page.get("original_url")
    is_revisit = original_key not in (page_key, (None, None))
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if is_revisit else payload)
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(*page_key, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(*original_key, digest, date),
            "WARC-Refers-To-Target-URI": _encode_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": page["original_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def _record_id(page_id: int | None, url: bytes, digest: str, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url.hex()} {digest} {date}')}>"


def _encode_uri(url: bytes) -> str:
    """Percent-encode whitespace, control characters and non-ASCII bytes for use in a header."""
    return quote(url, safe=punctuation)


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        headers[name] = value.strip()
    return headers


def _record_to_row(headers: dict[str, str], block: bytes, payloads: bool) -> dict:
    message = io.BytesIO(block)
    message.readline()
    length = int(_read_headers(message)["Content-Length"])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = message.read() if headers["WARC-Type"] == "response" else None
    if payload is not None and (len(payload), _digest(payload)) != (length, digest):
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} is damaged"
        )
    page_id = headers.get("WARC-Page-ID")
    refers_to = headers.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload if payloads else None,
    }
