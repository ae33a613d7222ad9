"""Data quality checks to run on delivered files before loading.

The jobs read an archived inbox. Functions that take an ``Inbox`` also work directly on files.
"""

from __future__ import annotations

import operator
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.functions.nested import count_json_fields
from pitchtrace.sources import metadata
from pitchtrace.sources.inbox import Inbox, TableInbox, get_manifest_files
from pitchtrace.sources.store import LINE_QUARANTINE, Store


def manifest_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the manifest with the delivered files, marking each ready, missing or unlisted."""
    return check_file_statuses(TableInbox.open(spark, folder))


def quarantine_tracking_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid tracking lines with their file name, line number and rejection reason."""
    invalid_df = TableInbox.open(spark, folder).unsound_lines()
    store = Store.for_output(spark, output, "quarantine")
    return store.write(
        LINE_QUARANTINE, invalid_df.select("file_name", "line_no", "line", "reason")
    )


def validate_metadata_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the metadata of each match in the manifest, returning one row per finding."""
    return validate_documents(TableInbox.open(spark, folder))


def metadata_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the flattened columns and types of the metadata documents to detect schema drift."""
    return profile_fields(TableInbox.open(spark, folder))


def check_file_statuses(inbox: Inbox) -> DataFrame:
    """Return each listed or delivered file with its ``status``, match ID and UTF-8 byte size."""
    sizes_by_kind = {
        "tracking": inbox.raw_lines()
        .groupBy("file_name")
        .agg(F.sum(F.octet_length("line") + 1).alias("size_bytes")),
        "metadata": inbox.raw_documents().select(
            "file_name", F.octet_length("content").cast("bigint").alias("size_bytes")
        ),
    }
    status = (
        F.when(F.col("match_id").isNull(), "unlisted")
        .when(F.col("size_bytes").isNull(), "missing")
        .otherwise("ready")
    )
    reports = (
        get_manifest_files(inbox.manifest, kind)
        .groupBy("file_name")
        .agg(F.min("match_id").alias("match_id"))
        .join(file_sizes, "file_name", "full")
        .select(
            F.lit(kind).alias("kind"),
            "file_name",
            "match_id",
            status.alias("status"),
            "size_bytes",
        )
        for kind, file_sizes in sizes_by_kind.items()
    )
    return reduce(DataFrame.unionByName, reports)


def validate_documents(inbox: Inbox) -> DataFrame:
    """Return a ``match_id`` and ``finding`` row for each failed check.

    A missing or invalid document reports only its rejection reason.
    """
    parsed = metadata.parse_documents(inbox.listed_documents())
    issues = F.array(
        *(
            F.when(condition, name)
            for name, condition in _document_quality_checks().items()
        )
    )
    findings = F.when(F.col("reason").isNull(), F.array_compact(issues)).otherwise(
        F.array("reason")
    )
    return parsed.select("match_id", F.explode(findings).alias("finding"))


def profile_fields(inbox: Inbox) -> DataFrame:
    """Count ``records`` and ``files`` per flattened column and JSON type.

    No schema is assumed. Invalid or unlisted documents are included if they are JSON objects.
    """
    fields = inbox.raw_documents().select(
        F.inline(count_json_fields(F.col("content"), "players"))
    )
    table = F.when(F.col("in_list"), "players").otherwise("matches")
    return fields.groupBy(table.alias("table_name"), "column_name", "json_type").agg(
        F.sum("records").alias("records"), F.count("*").alias("files")
    )


def _document_quality_checks() -> dict[str, Column]:
    """Return the failure condition of each data quality check on loadable documents."""
    player_ids = F.array_compact("record.players.id")
    team_ids = F.array("record.home_team.id", "record.away_team.id")
    unmatched_team_ids = F.array_except(
        F.array_compact("record.players.team_id"), team_ids
    )
    null_checks = (
        F.col(f"record.{path}").isNull() for path in chain(*metadata.SECTIONS.values())
    )
    return {
        "id_mismatch": metadata.document_match_id() != F.col("match_id"),
        "null_section": reduce(operator.or_, null_checks),
        "empty_lineup": F.size("record.players") == 0,
        "repeated_player": F.size(F.array_distinct(player_ids)) < F.size(player_ids),
        "foreign_player": F.size(unmatched_team_ids) > 0,
    }
