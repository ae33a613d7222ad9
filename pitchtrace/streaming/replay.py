"""Helpers for writing a streaming job's micro-batches and replaying stored tables through it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pitchtrace import workspace
from pitchtrace.sources.store import Store

REPLAY_BATCHES = 3


class StreamingJob(Protocol):
    """A streaming job that keeps its tables and its checkpoint in ``store``."""

    store: Store

    def follow(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer for the given streams, ready for a trigger and ``start()``."""

    def read(self) -> DataFrame:
        """Return the current result."""


def create_batch_writer(
    stream: DataFrame,
    output_mode: str,
    store: Store,
    write: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch to ``write`` and checkpoints to the store.

    After a failure, Spark retries the last batch with the same batch ID. Writes to the tables in
    ``pitchtrace.sources.batch_tables`` are idempotent, which gives exactly-once semantics.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write)
    return writer.option("checkpointLocation", f"{store.folder}/checkpoint")


def with_cached_batch(
    write: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap ``write`` to cache each micro-batch, for functions that read it more than once."""

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        # A full pass commits the state of every partition, even if ``write`` reads only some.
        batch_df.persist().write.format("noop").mode("append").save()
        try:
            write(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return write_cached


def replay(
    job: StreamingJob,
    tables: Sequence[DataFrame],
    order: str | Column,
    instalments: int = REPLAY_BATCHES,
) -> DataFrame:
    """Backfill a job from stored tables, one for each of its streams, and return its result.

    Rows are split into ``instalments`` micro-batches by the numeric value of ``order``. These are
    moved one at a time into the job's source folder, and after each the job resumes from its
    checkpoint and processes the new data. Rerunning on the same store resumes where it stopped.
    """
    spark = job.store.spark
    folders = [f"{job.store.folder}/replay/{index}" for index in range(len(tables))]
    if not all(
        workspace.exists(spark, f"{folder}/waiting/_SUCCESS") for folder in folders
    ):
        _write_micro_batches(
            tables, [f"{folder}/waiting" for folder in folders], order, instalments
        )

    streams = (
        spark.readStream.schema(df.schema).parquet(f"{folder}/arrived-*")
        for df, folder in zip(tables, folders, strict=True)
    )
    writer = job.follow(*streams).trigger(availableNow=True)
    for batch_index in range(instalments):
        for folder in folders:
            if workspace.exists(
                spark, staged_path := f"{folder}/waiting/instalment={batch_index}"
            ):
                workspace.move(spark, staged_path, f"{folder}/arrived-{batch_index}")
        writer.start().awaitTermination()
    return job.read()


def _write_micro_batches(
    tables: Sequence[DataFrame],
    folders: Sequence[str],
    order: str | Column,
    instalments: int,
) -> None:
    """Write tables partitioned by ``instalment``, using the first table's approximate quantiles."""
    arrival_order = (F.col(order) if isinstance(order, str) else order).cast("double")
    probabilities = [i / instalments for i in range(1, instalments)]
    bounds = (
        tables[0]
        .select(arrival_order.alias("arrival"))
        .approxQuantile("arrival", probabilities, 0.01)
    )
    batch_index = sum(
        ((arrival_order > bound).cast("int") for bound in bounds), F.lit(0)
    )

    def write(df: DataFrame, folder: str) -> None:
        writer = df.withColumn("instalment", batch_index).write.partitionBy(
            "instalment"
        )
        workspace.with_success_marker(writer).mode("overwrite").parquet(folder)

    writes = [
        partial(write, df, folder) for df, folder in zip(tables, folders, strict=True)
    ]
    workspace.run_concurrently(tables[0].sparkSession, writes)
