"""DataFrame utilities shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchtrace.llm.arrays import iter_batch_slices
from pitchtrace.workspace import stage

# Kernels use tens of bytes of memory per byte of text, and run fastest within the CPU cache.
UDF_BATCH_BYTES = 1 << 18


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_udf(
    kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF over small batches of whole texts and any extra columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy()
        slices = iter_batch_slices(sizes, UDF_BATCH_BYTES)
        return pa.concat_arrays(
            [kernel(*(column[part] for column in columns)) for part in slices]
        )

    return F.arrow_udf(apply, result_type)


def document_key() -> Column:
    """Return a document join key that handles null or duplicate IDs. Duplicate rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``key``, onto ``documents``.

    The results are staged, so the join has two plain shuffles that adaptive execution can split.
    """
    results = stage(results, "results")
    # A separate join key column lets Spark prune the text column before the shuffle if unused.
    join_key = "key" + "_" * max(map(len, documents.columns))
    keyed_df = documents.drop(*results.drop("key").columns).withColumn(
        join_key, document_key()
    )
    return keyed_df.join(
        results.withColumnRenamed("key", join_key), join_key, "left"
    ).drop(join_key)


def coalesce_empty_array(col_name: str) -> Column:
    return F.coalesce(col_name, F.array())


def bounded_sample(df: DataFrame, max_rows: int, *hash_cols: str) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows by hashing ``hash_cols``."""
    row_hash = F.xxhash64(*hash_cols)
    stride = max(1, df.count() // (2 * max_rows))
    return (
        df.filter(F.pmod(row_hash, F.lit(stride)) == 0)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each named integer value, ordered by ``order_by``.

    Each range partition is summed in its own task. Only the partition totals, one row per shuffle
    partition, are moved to a single partition.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = stage(partitioned, "ranges")

    def sum_preceding(value: Column, window: Window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(frame), F.lit(0))

    global_window = Window.orderBy("range")
    local_window = Window.partitionBy("range").orderBy(*order_by)
    totals = partitioned.groupBy("range").agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    offsets = totals.select(
        "range",
        F.struct(
            *(sum_preceding(F.col(name), global_window).alias(name) for name in values)
        ).alias("base"),
    )
    sums = {
        name: F.col("base")[name] + sum_preceding(value, local_window)
        for name, value in values.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), "range")
        .withColumns(sums)
        .drop("range", "base")
    )
