"""Build clean dimension tables from source tables that repeat rows for each match."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchtrace.sources.store import Store
from pitchtrace.workspace import run_concurrently, stage

# The columns that make up the name in each table.
_NAME_PARTS = {
    "stadiums": ["name"],
    "teams": ["name"],
    "coaches": ["first_name", "last_name"],
    "competition": ["name"],
}


def deduplicate_dimensions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write stadiums, teams, coaches and competitions deduplicated by ID, and report conflicts.

    Each ID keeps a row with its most frequent spelling, with ties broken lexicographically. The
    report contains that ``name`` and the counts of distinct ``spellings`` and ``source_rows``.
    """
    source = Store(spark, folder)
    target = source.for_rewrite(output, "dimensions")
    jobs = [partial(_deduplicate, source, target, table) for table in _NAME_PARTS]
    return reduce(DataFrame.unionByName, run_concurrently(spark, jobs))


def player_team_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each player's team history (SCD Type 2), with each spell valid until the next starts.

    An appearance is a lineup entry in a match with a non-null date. Returning to a former team
    starts a new spell.
    """
    store = Store(spark, folder)
    appearances = (
        store.players.dropna(subset=["id", "team_id"])
        .groupBy(F.col("id").alias("player_id"), "match_id")
        .agg(F.min("team_id").alias("team_id"))
        .join(store.matches.select("match_id", "date_time").dropna(), "match_id")
    )
    window = Window.partitionBy("player_id").orderBy("date_time", "match_id")
    spells = (
        appearances.withColumn(
            "moved", ~F.lag("team_id").over(window).eqNullSafe(F.col("team_id"))
        )
        .withColumn("spell", F.count_if("moved").over(window))
        .groupBy("player_id", "spell", "team_id")
        .agg(F.min("date_time").alias("valid_from"), F.count("*").alias("appearances"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("player_id").orderBy("spell")
    )
    history = spells.select(
        "player_id",
        "spell",
        "team_id",
        "valid_from",
        valid_to.alias("valid_to"),
        "appearances",
    )
    return Store.for_output(spark, output, "history").write(
        "player_team_history", history
    )


def _deduplicate(source: Store, target: Store, table: str) -> DataFrame:
    df = source.read(table).filter(F.col("id").isNotNull())
    variants = df.groupBy(
        "id", _normalise_name(_NAME_PARTS[table]).alias("spelling")
    ).agg(F.count("*").alias("mentions"), F.max(F.struct(*df.columns)).alias("row"))
    sort_key = F.struct(F.col("spelling").isNull(), -F.col("mentions"), "spelling")
    deduped = variants.groupBy("id").agg(
        F.min_by("spelling", sort_key).alias("name"),
        F.count("spelling").alias("spellings"),
        F.sum("mentions").alias("source_rows"),
        F.min_by("row", sort_key).alias("row"),
    )
    deduped = stage(deduped, table)
    target.write(table, deduped.select("row.*"))
    return deduped.select(
        F.lit(table).alias("dimension"), "id", "name", "spellings", "source_rows"
    )


def _normalise_name(name_cols: list[str]) -> Column:
    """Trim the name columns and concatenate them with spaces; return null if the result is empty."""
    return F.nullif(
        F.trim(F.concat_ws(" ", *(F.trim(c) for c in name_cols))), F.lit("")
    )
