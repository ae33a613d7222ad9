"""Task-side streaming file I/O for formats that Spark has no writer for.

Each task attempt writes to its own hidden temporary file and renames it on completion. The final
name depends only on the partition ID, so a retry overwrites the file instead of duplicating it.
Paths are recorded in a *manifest*, a table that Spark commits only after all tasks succeed.
Any file system that Arrow supports can be used: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pitchtrace.workspace import qualify_uri, make_new_folder

MANIFEST = "manifest.parquet"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder that must not already exist, and return its fully qualified URI for tasks."""
    make_new_folder(spark, folder)
    return qualify_uri(spark, folder)


def task_file_name(suffix: str) -> str:
    """Return the current task's output file name. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def create(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{name}.{TaskContext.get().taskAttemptId()}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    file_system.move(temp_path, f"{folder}/{name}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    file_system, folder = FileSystem.from_uri(folder_uri)
    return file_system.open_input_file(f"{folder}/{name}")


def commit_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write ``files``, and commit the file list as the folder's manifest."""
    files.write.parquet(f"{folder}/{MANIFEST}")
    return manifest(files.sparkSession, folder)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def repartition_by_file(files: DataFrame) -> DataFrame:
    return files.repartitionByRange(max(files.count(), 1), "file")
