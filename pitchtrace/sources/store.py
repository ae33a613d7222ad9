"""Read and write a folder of Parquet tables, each named ``<table>.parquet``."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchtrace import workspace
from pitchtrace.operators.layout import cluster_by_key
from pitchtrace.sources import schemas

logger = logging.getLogger(__name__)

FACT_TABLES = ("trackable_object", "timeframe")
LINE_QUARANTINE = "quarantined_lines"
DOCUMENT_QUARANTINE = "quarantined_documents"
# Commit log for stores loaded in batches. Only batches recorded here are visible to readers.
LEDGER = "load_ledger"

# Tables that can be partitioned by match, mapped to the sort column within each partition.
_SORT_COLUMNS = {**dict.fromkeys(FACT_TABLES, "frame"), LINE_QUARANTINE: "line_no"}
# Maximum concurrent writes when truncating the partitions of matches that no longer have rows.
_EMPTYING_WRITES = 8


@dataclass(frozen=True)
class Store:
    """Reads and writes the tables in ``folder``. A table may be one file or a folder of files."""

    spark: SparkSession
    folder: str

    @classmethod
    def for_output(cls, spark: SparkSession, folder: str | None, label: str) -> Store:
        """Return the store at ``folder`` or, if None, a new store in the shared working folder."""
        return cls(spark, folder or workspace.generate_output_path(spark, label))

    def for_rewrite(self, output: str | None, label: str) -> Store:
        """Return a store like ``for_output``, raising if it would overwrite the input tables."""
        if output and workspace.is_same_location(self.spark, self.folder, output):
            raise ValueError(
                f"the output would overwrite the tables that are read in {output}"
            )
        return Store.for_output(self.spark, output, label)

    @property
    def detections(self) -> DataFrame:
        return self.read("trackable_object")

    @property
    def timeframe(self) -> DataFrame:
        return self.read("timeframe")

    @property
    def players(self) -> DataFrame:
        return self.read("players")

    @property
    def matches(self) -> DataFrame:
        return self.read(self.stored_name("matches"))

    def stored_name(self, table: str) -> str:
        """Resolve a table's name in this store. Some stores save ``matches`` as ``match_info``."""
        uses_alias = (
            table == "matches" and not self.has(table) and self.has("match_info")
        )
        return "match_info" if uses_alias else table

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def has(self, table: str) -> bool:
        return workspace.exists(self.spark, self.path(table))

    def is_flat(self, table: str) -> bool:
        """Return whether a table has unpartitioned data files."""
        spark, path = self.spark, self.path(table)
        return workspace.is_file(spark, path) or any(
            workspace.glob(spark, f"{path}/*.parquet")
        )

    def finished_batches(self, table: str) -> list[int]:
        """Return the IDs of a table's completed batches in ascending order."""
        markers = workspace.glob(self.spark, f"{self.path(table)}/batch=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with its declared schema, so ``match_id`` partition values stay strings."""
        schema = schema or schemas.TABLES[table]
        if not (paths := self._valid_paths(table)):
            return create_empty_df(self.spark, schema)
        return self._scan(schema, *paths).select(*map(quoted, schema.names))

    def read_matches(self, table: str, matches: DataFrame) -> DataFrame:
        """Read ``matches`` from a table partitioned by match, without opening other files."""
        self.require_by_match(table)
        schema = schemas.TABLES[table]
        path = self.path(table)
        if self._valid_paths(table) != [path]:
            return self.read(table).join(matches, "match_id", "semi")
        if not (partition_paths := self._match_folders(table, schema, matches)):
            return create_empty_df(self.spark, schema)
        patterns = map(workspace.glob_escape, partition_paths)
        return self._scan(schema, *patterns, basePath=path).select(*schema.names)

    def read_as_stored(self, table: str) -> DataFrame:
        """Read a table with all stored columns, including those not in the declared schema."""
        if (
            table in FACT_TABLES
            and not self.is_flat(table)
            or not self._valid_paths(table)
        ):
            return self.read(table)
        return self.spark.read.parquet(*self._valid_paths(table))

    def write(
        self,
        table: str,
        df: DataFrame,
        *,
        by_match: bool = False,
        distinct: bool = False,
    ) -> DataFrame:
        """Overwrite a single table as ``write_all`` does, then read it back.

        With ``distinct``, exact duplicates are removed; see ``cluster_by_key``.
        """
        self._overwrite(table, df, by_match, distinct)
        return self.read(table, df.schema)

    def write_all(
        self, tables: Mapping[str, DataFrame], *, by_match: bool = False
    ) -> None:
        """Write tables concurrently, overwriting any existing data.

        By default, rows are written without a shuffle. With ``by_match``, the fact tables and the
        quarantined lines are partitioned by match, so each match can be read or replaced alone.
        """
        writes = [
            partial(self._overwrite, name, df, by_match) for name, df in tables.items()
        ]
        workspace.run_concurrently(self.spark, writes)

    def require_by_match(self, *tables: str) -> None:
        for table in filter(self.is_flat, tables):
            raise ValueError(
                f"{self.path(table)} must be written by match to replace matches"
            )

    def replace_matches(
        self, table: str, df: DataFrame, matches: DataFrame | None = None
    ) -> None:
        """Overwrite the match partitions present in ``df``, leaving unrelated files untouched.

        Dynamic partition overwrite only replaces partitions that receive rows, so existing
        partitions of ``matches`` with no rows in ``df`` are each overwritten with an empty file.
        """
        self.require_by_match(table)
        is_new = not self.has(table)
        writer = _partitioned_writer(table, df).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path(table))
        if matches is None or is_new:
            return
        matches_without_rows = matches.select("match_id").subtract(
            df.select("match_id").distinct()
        )
        matches_to_truncate = workspace.stage(matches_without_rows, "emptied-matches")
        if matches_to_truncate.isEmpty():
            return
        empty_df = create_empty_df(self.spark, df.drop("match_id").schema)
        partition_paths = self._match_folders(table, df.schema, matches_to_truncate)
        max_workers = _EMPTYING_WRITES

        def truncate_partitions(worker_index: int) -> None:
            for path in partition_paths[worker_index::max_workers]:
                empty_df.write.mode("overwrite").parquet(path)

        writes = [
            partial(truncate_partitions, worker_index)
            for worker_index in range(min(max_workers, len(partition_paths)))
        ]
        workspace.run_concurrently(self.spark, writes)

    def register_views(
        self, tables: Iterable[str] = tuple(schemas.STORE_TABLES)
    ) -> None:
        """Register each table, with all stored columns, as a temporary view of the same name."""
        for table in tables:
            self.read_as_stored(self.stored_name(table)).createOrReplaceTempView(table)

    def _scan(self, schema: StructType, *paths: str, **options: str) -> DataFrame:
        with workspace.batched_listing(self.spark):
            return self.spark.read.schema(schema).options(**options).parquet(*paths)

    def _match_folders(
        self, table: str, schema: StructType, matches: DataFrame
    ) -> list[str]:
        """Return a table's existing partition paths for ``matches``, using only its file listing."""
        files = self._scan(schema, self.path(table)).inputFiles()
        partition_paths = list({unquote(file.rpartition("/")[0]) for file in files})
        match_ids = [
            unquote(path.rpartition("/match_id=")[2]) for path in partition_paths
        ]
        listing = pa.table(
            [pa.array(c, pa.string()) for c in (partition_paths, match_ids)],
            ["at", "match_id"],
        )
        selected_partitions = self.spark.createDataFrame(listing).join(
            matches, "match_id", "semi"
        )
        return selected_partitions.toArrow()["at"].to_pylist()

    def _valid_paths(self, table: str) -> list[str]:
        """Return the table's path, or its committed batch paths if the ledger tracks the table."""
        path = self.path(table)
        if table not in schemas.STORE_TABLES or not self.has(LEDGER):
            return [path]
        if workspace.exists(self.spark, f"{path}/_SUCCESS"):
            return [path]
        return [f"{path}/batch={batch}" for batch in self.finished_batches(LEDGER)]

    def _overwrite(
        self, table: str, df: DataFrame, by_match: bool, distinct: bool = False
    ) -> None:
        if by_match and table in _SORT_COLUMNS:
            writer = _partitioned_writer(table, df, distinct)
        else:
            writer = (df.distinct() if distinct else df).write
        workspace.with_success_marker(writer).mode("overwrite").parquet(
            self.path(table)
        )
        logger.info("wrote %s", self.path(table))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _partitioned_writer(
    table: str, df: DataFrame, distinct: bool = False
) -> DataFrameWriter:
    clustered = cluster_by_key(df, "match_id", _SORT_COLUMNS[table], distinct=distinct)
    return clustered.write.partitionBy("match_id")
