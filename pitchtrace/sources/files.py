"""Read and write source files on any file system that Spark supports.

A source file arrives as a plain file, such as ``1234_tracking.txt``. Spark cannot name its output
files, so it writes a partition folder ``file_name=1234_tracking.txt`` whose part files, in name
order, make up the file. Both layouts are read the same way. Other subfolders are ignored.
"""

from __future__ import annotations

import re
from functools import reduce
from pathlib import PurePosixPath
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchtrace import workspace
from pitchtrace.operators.layout import cluster_by_key

TRACKING_SUFFIX = "_tracking.txt"
METADATA_SUFFIX = "_metadata.json"


def read_lines(
    spark: SparkSession, folder: str, include_files: DataFrame | None = None
) -> DataFrame:
    """Read each ``line`` with its ``file_name`` and position (``split`` and ``ordinal``).

    If ``include_files`` is given, only files whose ``file_name`` appears in it are opened.
    """
    part_name = F.col("_metadata.file_name")
    split = F.struct(
        F.length(part_name).alias("name_length"),
        part_name.alias("part"),
        F.col("_metadata.file_block_start").alias("start"),
    )
    return _with_file_name(
        _scan(spark, folder, lineSep="\n"), folder, include_files
    ).select(
        "file_name",
        split.alias("split"),
        F.monotonically_increasing_id().alias("ordinal"),
        F.col("value").alias("line"),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace the position columns from ``read_lines`` with a 1-based ``line_no`` per file.

    The input must be staged, as a second scan may split the files differently. Ordinals are only
    consecutive within a split, so offsets within a file are computed from one summary row per split.
    """
    splits = lines.groupBy("file_name", "split").agg(
        F.min("ordinal").alias("first"),
        (F.max("ordinal") - F.min("ordinal") + 1).alias("size"),
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = splits.select(
        "file_name",
        "split",
        (cumulative_size - F.col("size") + 1 - F.col("first")).alias("offset"),
    )
    return (
        lines.join(offsets, ["file_name", "split"], "left")
        .withColumn("line_no", F.col("ordinal") + F.col("offset"))
        .drop("split", "ordinal", "offset")
    )


def read_documents(
    spark: SparkSession, folder: str, include_files: DataFrame | None = None
) -> DataFrame:
    """Read whole UTF-8 files as ``file_name``, ``modified_at`` and ``content``.

    If ``include_files`` is given, only those files are read. Spark skips zero-byte files, so they
    are recovered from the file listing and have a null ``modified_at``.
    """
    scan = _scan(spark, folder, wholetext=True)
    contents = _with_file_name(scan, folder, include_files).select(
        "file_name",
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )
    file_names = _list_files(scan, folder)
    if include_files is not None:
        file_names = file_names.join(include_files, "file_name", "semi")
    return file_names.join(contents.hint("merge"), "file_name", "left").fillna(
        "", "content"
    )


def write_lines(lines: DataFrame, folder: str, order: str) -> None:
    """Write ``line`` to a new folder, partitioned by ``file_name`` and sorted by ``order``."""
    clustered = cluster_by_key(
        lines.select("file_name", order, "line"), "file_name", order
    )
    write_partitioned_lines(clustered, folder, order)


def write_partitioned_lines(lines: DataFrame, folder: str, order: str) -> None:
    """Write lines like ``write_lines``, but without a shuffle.

    Each file's lines must already be ordered across partitions.
    """
    workspace.make_new_folder(lines.sparkSession, folder)
    sorted_lines = lines.sortWithinPartitions("file_name", order).select(
        "file_name", "line"
    )
    sorted_lines.write.mode("append").partitionBy("file_name").text(folder)


def read_written_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``line`` with its ``file_name`` from a folder written by ``write_lines``."""
    with workspace.batched_listing(spark):
        lines = spark.read.schema("line string, file_name string").text(
            folder, lineSep="\n"
        )
    # With no files, no partitions are discovered and the reader treats file_name as a data column.
    return lines.limit(0) if lines.select("line").isEmpty() else lines


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to a new folder, partitioned by ``file_name``."""
    write_lines(
        documents.withColumnRenamed("content", "line"), folder, order="modified_at"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest from a CSV file with a header row."""
    return spark.read.csv(path, header=True).select(
        "match_id", "metadata_file", "tracking_file"
    )


def list_delivered_matches(spark: SparkSession, *folders: str) -> DataFrame:
    """List each ``match_id`` found in the folders' standard file names, without opening files."""
    listings = (_list_files(_scan(spark, folder), folder) for folder in folders)
    suffixes = "|".join(map(re.escape, (TRACKING_SUFFIX, METADATA_SUFFIX)))
    match_id = F.regexp_extract("file_name", rf"(.+)(?:{suffixes})$", 1).alias(
        "match_id"
    )
    matches = reduce(DataFrame.unionByName, listings).select(match_id)
    return matches.filter(F.col("match_id") != "").distinct()


def build_manifest(matches: DataFrame) -> DataFrame:
    """Build a manifest with the standard metadata and tracking file names for each ``match_id``."""
    return matches.select(
        "match_id",
        F.concat("match_id", F.lit(METADATA_SUFFIX)).alias("metadata_file"),
        F.concat("match_id", F.lit(TRACKING_SUFFIX)).alias("tracking_file"),
    )


def _scan(spark: SparkSession, folder: str, **options) -> DataFrame:
    return spark.read.text(folder, recursiveFileLookup=True, **options)


def _with_file_name(
    scan: DataFrame, folder: str, include_files: DataFrame | None
) -> DataFrame:
    """Add ``file_name`` and filter on it so that Spark prunes files when planning the scan.

    Pruning requires the included names as literals in the plan, which already holds every path.
    """
    file_name = _extract_file_name(
        scan.sparkSession, folder, F.col("_metadata.file_path")
    )
    df = scan.withColumn("file_name", file_name).filter(F.col("file_name") != "")
    if include_files is None:
        return df
    hex_names = (
        include_files.select(F.hex("file_name"))
        .dropna()
        .toArrow()
        .column(0)
        .to_pylist()
    )
    return df.filter(f"hex(file_name) IN ({', '.join(map(repr, ['', *hex_names]))})")


def _list_files(scan: DataFrame, folder: str) -> DataFrame:
    spark = scan.sparkSession
    paths = spark.createDataFrame(
        pa.table({"path": pa.array(scan.inputFiles(), pa.string())})
    )
    file_names = paths.select(
        _extract_file_name(spark, folder, F.col("path")).alias("file_name")
    )
    return file_names.filter(F.col("file_name") != "").distinct()


def _extract_file_name(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Return the source file name for a plain or part file in ``folder``, else an empty string."""

    def percent_decode(text: Column) -> Column:
        # A plus sign is literal in URIs and partition names, so it must not decode to a space.
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    depth = (
        len(PurePosixPath(urlsplit(workspace.qualify_uri(spark, folder)).path).parts)
        - 1
    )
    folder_pattern = rf"^[^:]+:(?://[^/]*)?+(?:/[^/]+){{{depth}}}/"
    plain_name = F.regexp_extract(uri, folder_pattern + "([^/]+)$", 1)
    partition_value = F.regexp_extract(
        uri, folder_pattern + "file_name=([^/]+)/[^/]+$", 1
    )
    return percent_decode(F.concat(plain_name, percent_decode(partition_value)))
