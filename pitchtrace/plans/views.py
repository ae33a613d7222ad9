"""Spark SQL access to the stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, VariantType

from pitchtrace.functions.nested import FIELD_PATH
from pitchtrace.functions.point_lists import pair_summary
from pitchtrace.operators import pairs
from pitchtrace.sources import feed, metadata
from pitchtrace.sources.inbox import TableInbox
from pitchtrace.sources.schemas import STORE_TABLES
from pitchtrace.sources.store import DOCUMENT_QUARANTINE, Store, quoted
from pitchtrace.tracking.positions import crowded_frames, filter_identified
from pitchtrace.units import TWO_MINUTES


def run_sql(
    spark: SparkSession,
    folder: str,
    query: str,
    tables: Iterable[str] = tuple(STORE_TABLES),
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run Spark SQL on a store, registering its ``tables`` as views with all stored columns.

    Also provides what the ``build_spread_query`` SQL needs: the ``pair_summary`` UDF, the
    ``crowded_frames`` view and defaults for the ``window_frames`` and ``tile_points`` parameters.
    """
    store = Store(spark, folder)
    store.register_views(tables)
    spark.udf.register("pair_summary", pair_summary)
    # Finding skewed frames requires a scan of the detections, so it is done on demand.
    if "crowded_frames" in query.lower():
        _get_hot_key_digests(store).createOrReplaceTempView("crowded_frames")
    defaults = {"window_frames": TWO_MINUTES, "tile_points": pairs.TILE_POINTS}
    return spark.sql(query, args={**defaults, **(parameters or {})})


def build_spread_query() -> str:
    """Return the SQL query that ranks the tumbling windows of each match by spread."""
    return (
        resources.files(__package__)
        .joinpath("ranked_window_spread.sql")
        .read_text("utf-8")
    )


def window_spread_sql(
    spark: SparkSession, folder: str, frames: int = TWO_MINUTES
) -> DataFrame:
    """Rank all two-minute windows of each match by spread, using SQL on the position table."""
    return run_sql(
        spark,
        folder,
        build_spread_query(),
        ["trackable_object"],
        {"window_frames": frames},
    )


def query_undeclared_fields(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load matches and line-ups with all source fields, and query those not in the declared schema.

    ``entry`` is a player's 1-based line-up index, or 0 for match-level fields. Arrays are stored
    but excluded from the result.
    """
    inbox = TableInbox.open(spark, folder).unpack(lines=False, unlisted=True)
    documents = inbox.documents(keep_unknown_fields=True)
    tables = {
        "matches": metadata.match_rows(documents),
        "players": metadata.extract_player_entries(documents),
    }
    store = Store(spark, folder).for_rewrite(output, "metadata")
    store.write_all(tables | {DOCUMENT_QUARANTINE: feed.filter_invalid(documents)})

    entry_exprs = {"matches": "0", "players": "entry"}
    query = " UNION ALL ".join(
        _undeclared_values_sql(store, *item) for item in entry_exprs.items()
    )
    return run_sql(spark, store.folder, query, tables)


def _undeclared_values_sql(store: Store, table: str, entry_expr: str) -> str:
    """Build SQL that unpivots a table's undeclared columns into one row per scalar value."""

    def build_stack_row(column: StructField) -> str:
        path = f"string(X'{column.metadata[FIELD_PATH].encode().hex()}')"
        value = quoted(column.name)
        if isinstance(column.dataType, DoubleType):
            return f"{path}, {value}, NULL"
        if isinstance(column.dataType, VariantType):
            value = f"IF(schema_of_variant({value}) = 'STRING', {value}, NULL)"
        return f"{path}, NULL, string({value})"

    declared_paths = {None, *STORE_TABLES[table].names} - {"match_id"}
    stored_schema = store.read_as_stored(table).schema
    stack_rows = [
        build_stack_row(column)
        for column in stored_schema
        if column.metadata.get(FIELD_PATH) not in declared_paths
    ]
    stack_rows.append("'', double(NULL), string(NULL)")
    return f"""
        SELECT * FROM (
            SELECT '{table}' AS table_name, match_id, {entry_expr} AS entry,
                   stack({len(stack_rows)}, {", ".join(stack_rows)})
                       AS (column_name, number_value, text_value)
            FROM {table}
        )
        WHERE number_value IS NOT NULL OR text_value IS NOT NULL"""


def _get_hot_key_digests(store: Store) -> DataFrame:
    digests = crowded_frames(filter_identified(store.detections)).digests
    return store.spark.range(1).toDF("digest").limit(0) if digests is None else digests
