"""Parse match metadata (one JSON document per match) and split it into six dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.functions.nested import (
    SEPARATOR,
    flatten_struct,
    extract_undeclared_fields,
    with_field_columns,
)
from pitchtrace.functions.strict_json import with_parsed_record
from pitchtrace.sources.feed import filter_valid
from pitchtrace.sources.schemas import MATCH_DOCUMENT

_KICK_OFF_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"

# Maps each table to the document paths that supply its rows.
SECTIONS = {
    "stadiums": ["stadium"],
    "teams": ["home_team", "away_team"],
    "coaches": ["home_team_coach", "away_team_coach"],
    "competition": ["competition_edition.competition"],
}


def parse_documents(
    documents: DataFrame, *, keep_unknown_fields: bool = False
) -> DataFrame:
    """Parse the ``content`` column into ``record`` and report validation failures in ``reason``.

    The reason is ``missing_file`` (null content), ``unreadable``, ``missing_field``, or null for a
    valid document. The raw text is retained only for invalid documents. Unknown fields never fail
    validation. With ``keep_unknown_fields``, they are collected in ``undeclared`` and each becomes
    a column in the dimension tables.
    """
    record = F.col("record")
    reason = (
        F.when(F.col("content").isNull(), "missing_file")
        .when(record.isNull(), "unreadable")
        .when(record["id"].isNull() | record["players"].isNull(), "missing_field")
    )
    checked = with_parsed_record(documents, "content", MATCH_DOCUMENT).withColumn(
        "reason", reason
    )
    if keep_unknown_fields:
        valid_content = F.when(F.col("reason").isNull(), F.make_valid_utf8("content"))
        checked = checked.withColumn(
            "undeclared",
            extract_undeclared_fields(valid_content, MATCH_DOCUMENT, "players"),
        )
    return checked.withColumn(
        "content", F.when(F.col("reason").isNotNull(), F.col("content"))
    )


def document_match_id() -> Column:
    """Return the match ID declared in a parsed document, as a string."""
    return F.col("record.id").cast("string")


def match_rows(checked: DataFrame) -> DataFrame:
    """Flatten each valid document to one row with the input's ``match_id``, excluding players."""
    columns = flatten_struct(F.col("record"), checked.schema["record"].dataType)
    raw_date_time = F.col("date_time")
    kick_off = F.when(
        raw_date_time.rlike(_KICK_OFF_PATTERN), raw_date_time.try_cast("timestamp")
    )
    flattened = filter_valid(checked).select(
        "match_id",
        *columns,
        *_optional_undeclared_column(checked, F.get("undeclared", 0)),
    )
    return _expand_undeclared_fields(
        flattened.drop("players").withColumn("date_time", kick_off)
    )


def player_rows(checked: DataFrame) -> DataFrame:
    """Return one row per line-up entry, using the document's own ID as ``match_id``."""
    return extract_player_entries(
        checked.withColumn("match_id", document_match_id())
    ).drop("entry")


def extract_player_entries(checked: DataFrame) -> DataFrame:
    """Explode line-ups into rows with the input's ``match_id`` and a 1-based ``entry`` position."""
    entries = filter_valid(checked).select(
        "*", F.posexplode("record.players").alias("entry", "section")
    )
    entries = entries.withColumn("entry", F.col("entry") + 1)
    return _flatten_sections(
        entries, F.get("undeclared", F.col("entry")), "match_id", "entry"
    )


def build_dimension_table(checked: DataFrame, table: str) -> DataFrame:
    """Build one dimension table. Stadiums, teams, coaches and competitions are not deduplicated."""
    if table not in SECTIONS:
        return {"matches": match_rows, "players": player_rows}[table](checked)

    def build_section_struct(path: str) -> Column:
        prefix = F.lit(f"{path}.".replace(".", SEPARATOR))
        return F.struct(
            F.col(f"record.{path}").alias("section"), prefix.alias("prefix")
        )

    sections = filter_valid(checked).select(
        "*", F.inline(F.array(*map(build_section_struct, SECTIONS[table])))
    )
    prefixed_fields = F.map_filter(
        F.get("undeclared", 0), lambda name, _: name.startswith(F.col("prefix"))
    )
    unprefixed_fields = F.transform_keys(
        prefixed_fields, lambda name, _: F.substr(name, F.length("prefix") + 1)
    )
    return _flatten_sections(sections, unprefixed_fields)


def build_dimension_tables(checked: DataFrame) -> dict[str, DataFrame]:
    return {
        table: build_dimension_table(checked, table)
        for table in ("matches", *SECTIONS, "players")
    }


def _flatten_sections(
    df: DataFrame, undeclared: Column, *leading_columns: str
) -> DataFrame:
    """Flatten each non-null ``section`` struct into one row."""
    columns = flatten_struct(F.col("section"), df.schema["section"].dataType)
    non_null_sections = df.filter(F.col("section").isNotNull())
    return _expand_undeclared_fields(
        non_null_sections.select(
            *leading_columns, *columns, *_optional_undeclared_column(df, undeclared)
        )
    )


def _optional_undeclared_column(checked: DataFrame, undeclared: Column) -> list[Column]:
    return [undeclared.alias("undeclared")] if "undeclared" in checked.columns else []


def _expand_undeclared_fields(df: DataFrame) -> DataFrame:
    return with_field_columns(df, "undeclared") if "undeclared" in df.columns else df
