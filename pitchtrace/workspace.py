"""Scratch storage in the shared folder configured by ``spark.checkpoint.dir``.

Intermediate results are staged there as Parquet so that they survive executor loss.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

TASK_ROWS = 1_000_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchtrace-"))
    return sc.getCheckpointDir()


def generate_output_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder for output with no explicit destination."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/pitchtrace/{label}-{uuid.uuid4().hex}"
    )


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary folder that is deleted when the application exits."""
    folder = generate_output_path(spark, label)
    make_new_folder(spark, folder)
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.deleteOnExit(path)
    return folder


def stage(rows: DataFrame, label: str, about_rows: int | None = None) -> DataFrame:
    """Materialize ``rows`` as temporary Parquet and read them back to truncate their lineage.

    For narrow rows, pass an estimated row count as ``about_rows`` to coalesce the output. This
    avoids small tasks and files regardless of the session's shuffle partition count.
    """
    spark = rows.sparkSession
    if about_rows is not None:
        rows = rows.coalesce(
            max(spark.sparkContext.defaultParallelism, about_rows // TASK_ROWS)
        )
    folder = make_scratch_folder(spark, label)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_and_clean_shuffle(rows: DataFrame, label: str) -> DataFrame:
    """Stage the result of a large shuffle and have Spark delete the shuffle files immediately."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return stage(rows, label)


def stage_all(**dfs_by_label: DataFrame) -> list[DataFrame]:
    """Stage several independent DataFrames concurrently."""
    spark = next(iter(dfs_by_label.values())).sparkSession
    return run_concurrently(
        spark, [partial(stage, df, label) for label, df in dfs_by_label.items()]
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session tuning config for the actions inside the ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # If the value was already set, another thread may be responsible for restoring it.
        if previous_value != value:
            spark.conf.set(name, previous_value)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Use one file-listing task per core instead of per folder for tables opened in the block."""
    return setting(
        spark, _LISTING_TASKS_SETTING, str(spark.sparkContext.defaultParallelism)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle whose cost is not proportional to its byte size."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def with_success_marker(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to create ``_SUCCESS`` on completion, regardless of cluster defaults."""
    with_marker = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    return with_marker.option("partitionOverwriteMode", "static")


def make_new_folder(spark: SparkSession, folder: str) -> None:
    if exists(spark, folder):
        raise FileExistsError(folder)
    make_folder(spark, folder)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI (scheme and host) that resolves identically on every node."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def is_same_location(spark: SparkSession, left: str, right: str) -> bool:
    return qualify_uri(spark, left) == qualify_uri(spark, right)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isFile(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def glob_escape(location: str) -> str:
    """Escape Hadoop glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, source)
    if not file_system.rename(path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
