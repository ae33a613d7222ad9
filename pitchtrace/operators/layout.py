"""Repartition and sort rows for a write partitioned by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchtrace.workspace import get_shuffle_partitions


def cluster_by_key(
    df: DataFrame, key: str, sort_col: str, *, distinct: bool = False
) -> DataFrame:
    """Cluster each key into as few consecutive partitions as possible, sorted by ``sort_col``.

    A short clip becomes one file, while a very long recording is split across many tasks. Keys are
    distributed by hash so that no single task has to write all the small files.

    With ``distinct``, the same shuffle and sort also drop exact duplicates. All copies of a row go
    to one task, so the caller must reduce heavily duplicated rows first.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(key)
    if not distinct:
        # Break ties by source partition to split large groups with the same key and sort value.
        partitioned = df.repartitionByRange(
            num_partitions, key_hash, sort_col, F.spark_partition_id()
        )
        return partitioned.sortWithinPartitions(key, sort_col)

    # A row hash also splits such groups, but keeps duplicates in the same partition.
    row_hash = F.xxhash64(*df.columns)
    other_cols = df.drop(key, sort_col).columns
    dedup_window = Window.partitionBy(key, sort_col, row_hash, key_hash).orderBy(
        *other_cols
    )
    return (
        reorder_for_compression(df, sort_col)
        .repartitionByRange(num_partitions, key_hash, sort_col, row_hash)
        # Sort explicitly, as the window's implicit sort would store both hashes with every row.
        .sortWithinPartitions(key, sort_col, row_hash, key_hash, *other_cols)
        .withColumn(
            "repeat", F.row_number().over(dedup_window) > F.rank().over(dedup_window)
        )
        .filter(~F.col("repeat"))
        .select(*df.columns)
        .sortWithinPartitions(key, sort_col)
    )


def reorder_for_compression(df: DataFrame, sort_col: str) -> DataFrame:
    """Move ``sort_col`` and the measurement columns ahead of the id and name columns.

    Ids repeat in every row of a series, so keeping them adjacent improves shuffle compression.
    """
    varying_cols = [
        sort_col,
        *(name for name, dtype in df.drop(sort_col).dtypes if dtype == "double"),
    ]
    return df.select(*varying_cols, *df.drop(*varying_cols).columns)
