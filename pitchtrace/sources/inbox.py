"""Source data awaiting ingestion: a manifest, tracking files and metadata files."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.operators.joins import join_lookup
from pitchtrace.sources import feed, files, metadata
from pitchtrace.sources.store import Store
from pitchtrace.workspace import make_scratch_folder, run_concurrently, stage


def get_manifest_files(manifest: DataFrame, file_type: str) -> DataFrame:
    """Return ``match_id`` and ``file_name`` for the listed ``tracking`` or ``metadata`` files."""
    return manifest.select("match_id", F.col(f"{file_type}_file").alias("file_name"))


def with_match_id(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Join lines to the manifest, returning each line once per match that references its file."""
    return join_lookup(
        lines, get_manifest_files(manifest, "tracking"), ["file_name"], spread_by="line"
    )


@dataclass(frozen=True)
class Inbox(ABC):
    """Base class for file and table sources. Parsing dominates load cost, so results are staged."""

    manifest: DataFrame

    @abstractmethod
    def raw_lines(self) -> DataFrame:
        """Return ``file_name``, ``line`` and the line's position for all tracking files."""

    @abstractmethod
    def raw_documents(self) -> DataFrame:
        """Return ``file_name``, ``modified_at`` and ``content`` for all metadata files."""

    def narrowed(self) -> Inbox:
        """Return an inbox limited to the manifest's files, if the source supports file pruning."""
        return self

    def lines(self) -> DataFrame:
        """Parse and validate the manifest's tracking lines, with ``match_id`` and ``line_no``."""
        manifest_lines = with_match_id(self.narrowed().raw_lines(), self.manifest)
        return stage(feed.parse_lines(manifest_lines), "lines")

    def unsound_lines(self) -> DataFrame:
        """Return invalid lines with ``line_no``, including those of files not in the manifest."""
        return feed.filter_invalid(feed.parse_lines(self.raw_lines()))

    def listed_documents(self) -> DataFrame:
        """Return one row per manifest ``match_id``, with null ``content`` for a missing file."""
        expected_files = get_manifest_files(self.manifest, "metadata")
        # Force a sort-merge join: documents compress so well that Spark would broadcast a large set.
        return expected_files.join(
            self.narrowed().raw_documents().hint("merge"), "file_name", "left"
        )

    def documents(self, *, keep_unknown_fields: bool = False) -> DataFrame:
        """Parse and validate ``listed_documents``."""
        manifest_documents = self.listed_documents()
        parsed = metadata.parse_documents(
            manifest_documents, keep_unknown_fields=keep_unknown_fields
        )
        return stage(parsed, "documents")


@dataclass(frozen=True)
class FileInbox(Inbox):
    """An inbox backed by tracking and metadata folders. Empty tracking files count as missing."""

    tracking_folder: str
    metadata_folder: str | None = None
    listed_only: bool = False

    def raw_lines(self) -> DataFrame:
        spark = self.manifest.sparkSession
        return files.read_lines(spark, self.tracking_folder, self._wanted("tracking"))

    def raw_documents(self) -> DataFrame:
        spark = self.manifest.sparkSession
        return files.read_documents(
            spark, self.metadata_folder, self._wanted("metadata")
        )

    def narrowed(self) -> FileInbox:
        return replace(self, listed_only=True)

    def lines(self) -> DataFrame:
        return files.with_line_numbers(super().lines())

    def unsound_lines(self) -> DataFrame:
        validation_results = stage(
            feed.parse_lines(self.raw_lines()).drop("record"), "line-verdicts"
        )
        return feed.filter_invalid(files.with_line_numbers(validation_results))

    def _wanted(self, file_type: str) -> DataFrame | None:
        return (
            get_manifest_files(self.manifest, file_type) if self.listed_only else None
        )


@dataclass(frozen=True)
class TableInbox(Inbox):
    """An inbox archived as tables: ``match_manifest``, ``tracking_lines``, ``metadata_files``."""

    archive: Store

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TableInbox:
        archive = Store(spark, folder)
        return cls(archive.read("match_manifest"), archive)

    def raw_lines(self) -> DataFrame:
        return self.archive.read("tracking_lines")

    def raw_documents(self) -> DataFrame:
        return self.archive.read("metadata_files")

    def unpack(
        self, *, lines: bool = True, documents: bool = True, unlisted: bool = False
    ) -> FileInbox:
        """Restore archived files to a scratch folder so they load like newly delivered files.

        Files that are not in the manifest are restored only if ``unlisted`` is set.
        """

        def filter_for_restore(
            df: DataFrame, file_type: str, spread_by: str
        ) -> DataFrame:
            if unlisted:
                return df
            manifest_files = get_manifest_files(self.manifest, file_type)
            return join_lookup(
                df, manifest_files, ["file_name"], "semi", spread_by=spread_by
            )

        def restore_lines() -> None:
            files.write_lines(
                filter_for_restore(self.raw_lines(), "tracking", "line_no"),
                tracking_folder,
                "line_no",
            )

        def restore_documents() -> None:
            files.write_documents(
                filter_for_restore(self.raw_documents(), "metadata", "file_name"),
                metadata_folder,
            )

        folder = make_scratch_folder(self.archive.spark, "deliveries")
        tracking_folder = f"{folder}/tracking"
        metadata_folder = f"{folder}/metadata"
        run_concurrently(
            self.archive.spark,
            [restore_lines] * lines + [restore_documents] * documents,
        )
        return FileInbox(self.manifest, tracking_folder, metadata_folder)
