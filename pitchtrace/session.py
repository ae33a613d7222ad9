"""SparkSession setup for the CLI. Every job also accepts a caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming jobs never drop late data, so their state must be able to outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource sizing are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("pitchtrace")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def get_local_session(cores: int, memory_mb: int = 4096) -> SparkSession:
    """Get or create a local-mode session sized for a single machine."""
    # For batch jobs, favour GC throughput over short pauses and preallocate heap to limit resizing.
    jvm_options = f"-XX:+UseParallelGC -XX:+AlwaysPreTouch -Xms{memory_mb // 2}m -Xmn{memory_mb // 4}m"
    return get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": f"{memory_mb}m",
            "spark.driver.extraJavaOptions": jvm_options,
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
            # Most generated code is reused across jobs and across streaming job restarts.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            # A few megabytes of tracking data hold a million rows, so split even small inputs.
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        }
    )
