"""Parquet tables written in numbered batches, for jobs that may be interrupted at any time.

Each batch has its own partition directory and is committed once Spark writes its success marker.
Rewriting a batch overwrites the earlier attempt, so retries are idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchtrace import workspace
from pitchtrace.sources.store import Store, create_empty_df

SNAPSHOT_EVERY = 50
SNAPSHOT_BUCKETS = 1024


@dataclass(frozen=True)
class Buckets:
    """Hash partitioning of a batch by ``column`` into a fixed number of directories."""

    column: str
    count: int

    def number(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.column).cast("string")), F.lit(self.count))

    def touched_by(self, rows: DataFrame) -> list[int]:
        return rows.agg(F.collect_set(self.number())).first()[0]


@dataclass(frozen=True)
class BatchTable:
    """An append-only table in a store. ``columns`` is its schema as DDL."""

    store: Store
    name: str
    columns: str

    @property
    def path(self) -> str:
        return self.store.path(self.name)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def finished(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self.store.finished_batches(self.name)

    def next_batch(self) -> int:
        return max(self.finished(), default=-1) + 1

    def write(
        self, batch: int, rows: DataFrame, buckets: Buckets | None = None
    ) -> None:
        rows = rows.to(self.schema)
        writer = rows.write
        if buckets is not None:
            bucketed = rows.withColumn("bucket", buckets.number()).hint(
                "rebalance", "bucket"
            )
            writer = bucketed.write.partitionBy("bucket")
        workspace.with_success_marker(writer).mode("overwrite").parquet(
            self._folder(batch)
        )

    def clear(self, batch: int) -> None:
        """Overwrite a batch with an empty DataFrame, if its directory exists."""
        if workspace.exists(self.store.spark, self._folder(batch)):
            self.write(batch, create_empty_df(self.store.spark, self.schema))

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (by default all committed ones), with a ``batch`` column."""
        return self._read(
            map(self._folder, self.finished() if batches is None else batches)
        )

    def read_buckets(self, partitions: Iterable[tuple[int, int]]) -> DataFrame:
        """Read the given (batch, bucket) partitions, which must exist."""
        return self._read(
            f"{self._folder(batch)}/bucket={bucket}" for batch, bucket in partitions
        )

    def stored_buckets(
        self, batches: Sequence[int], buckets: Sequence[int] | None = None
    ) -> list[tuple[int, int]]:
        """List existing (batch, bucket) partitions, oldest first, optionally filtered by bucket."""

        def to_glob(ids: Sequence[int] | None) -> str:
            return "*" if ids is None else "{" + ",".join(map(str, ids)) + "}"

        pattern = f"{self.path}/batch={to_glob(batches)}/bucket={to_glob(buckets)}"
        dir_names = (
            folder.split("/")[-2:]
            for folder in workspace.glob(self.store.spark, pattern)
        )
        return sorted(
            tuple(int(name.partition("=")[2]) for name in pair) for pair in dir_names
        )

    def _read(self, folders: Iterable[str]) -> DataFrame:
        spark = self.store.spark
        schema = self.schema.add("batch", "long")
        if not (folders := list(folders)):
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).drop("bucket")

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"


class KeyedTable:
    """A table that supports upserts: a batch replaces all rows for the keys it contains.

    A batch stores only its changes. Every ``SNAPSHOT_EVERY``-th batch is instead a snapshot of all
    buckets (hashed on the first key column) that changed since the previous snapshot. A read only
    needs the latest snapshot of each requested bucket and the few delta batches since.
    """

    def __init__(
        self, store: Store, name: str, columns: str, keys: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        self.log = BatchTable(store, name, f"{columns}, deleted boolean")
        self.buckets = Buckets(self.keys[0], SNAPSHOT_BUCKETS)

    def read(
        self, before: int | None = None, touched_by: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table as it was prior to batch ``before``.

        ``touched_by`` restricts the result to its key values; its columns may be any key prefix.
        """
        snapshots, deltas = self._history(before)
        versions = self._on_top_of(snapshots, deltas, touched_by)
        if touched_by is not None:
            versions = versions.join(touched_by.distinct(), touched_by.columns, "semi")
        return self._newest(versions).filter(~F.col("deleted")).drop("deleted")

    def changes(self, batch: int) -> DataFrame:
        """Return the rows written by a batch."""
        return self.log.read([batch])

    def upsert(
        self, rows: DataFrame, batch: int | None = None, deleted: Column | bool = False
    ) -> None:
        """Upsert ``rows`` as the given or next batch. Rows flagged ``deleted`` are tombstones."""
        batch = self.log.next_batch() if batch is None else batch
        changes = rows.withColumn("deleted", F.lit(deleted)).to(self.log.schema)
        if not _is_snapshot(batch):
            self.log.write(batch, changes.hint("rebalance", *self.keys))
            return
        snapshots, deltas = self._history(before=batch)
        changes = workspace.stage(changes, "changes").withColumn("batch", F.lit(batch))
        deltas = deltas.unionByName(changes)
        versions = self._on_top_of(snapshots, deltas, touched_by=deltas)
        self.log.write(batch, self._newest(versions), self.buckets)

    def _history(self, before: int | None) -> tuple[list[int], DataFrame]:
        """Return the snapshot batch IDs and the rows written since the latest snapshot."""
        batches = [
            batch for batch in self.log.finished() if before is None or batch < before
        ]
        snapshots = list(filter(_is_snapshot, batches))
        latest_snapshot = max(snapshots, default=-1)
        return snapshots, self.log.read(
            [batch for batch in batches if batch > latest_snapshot]
        )

    def _on_top_of(
        self, snapshots: list[int], deltas: DataFrame, touched_by: DataFrame | None
    ) -> DataFrame:
        if not snapshots:
            return deltas
        buckets = None if touched_by is None else self.buckets.touched_by(touched_by)
        latest_by_bucket = {
            bucket: batch
            for batch, bucket in self.log.stored_buckets(snapshots, buckets)
        }
        return deltas.unionByName(
            self.log.read_buckets((latest_by_bucket[b], b) for b in latest_by_bucket)
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        )
        latest = versions.withColumn("age", version_rank).filter(F.col("age") == 1)
        return latest.select(*self.log.schema.names)


def _is_snapshot(batch: int) -> bool:
    return batch > 0 and batch % SNAPSHOT_EVERY == 0
