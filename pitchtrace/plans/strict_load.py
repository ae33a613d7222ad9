"""A resumable load that commits each match atomically."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.operators.joins import join_lookup
from pitchtrace.sources import feed, metadata
from pitchtrace.sources.batch_tables import BatchTable
from pitchtrace.sources.inbox import Inbox, TableInbox
from pitchtrace.sources.schemas import STORE_TABLES
from pitchtrace.sources.store import LEDGER, Store
from pitchtrace.workspace import exists, make_folder, run_concurrently, stage

# Each wave writes the fact tables, then the dimension tables, then its ledger entries.
STEPS_PER_WAVE = 3

_COUNTED_TABLES = {
    "frame_rows": "timeframe",
    "object_rows": "trackable_object",
    "player_rows": "players",
}


class StrictLoad:
    """Load a store's eight tables in waves of matches, recording processed matches in a ledger.

    Each wave writes one batch per table and commits by writing the ledger last. Only committed
    batches are visible, so reports never see an interrupted wave, and the next run clears it first.
    """

    def __init__(self, store: Store) -> None:
        self.store = store
        self.tables = {
            name: BatchTable(store, name, schema.toDDL())
            for name, schema in STORE_TABLES.items()
        }
        self.ledger = BatchTable(
            store, LEDGER, "match_id string, status string, first_bad_line bigint"
        )

    def run(self, inbox: Inbox, waves: int = 4, max_steps: int | None = None) -> None:
        """Load manifest matches not yet in the ledger, stopping after ``max_steps`` if set."""
        self._prepare()
        for step in islice(self._steps(inbox, waves), max_steps):
            step()

    def report(self) -> DataFrame:
        """Return the status, row counts and first invalid line of each processed match."""
        report = self.ledger.read()
        for column, table in _COUNTED_TABLES.items():
            counts = (
                self.store.read(table)
                .groupBy("match_id")
                .agg(F.count("*").alias(column))
            )
            report = report.join(counts, "match_id", "left").fillna(0, column)
        return report.select("match_id", "status", *_COUNTED_TABLES, "first_bad_line")

    def _prepare(self) -> None:
        spark = self.store.spark
        uncommitted_batch = self.ledger.next_batch()
        if any(
            exists(spark, f"{table.path}/_SUCCESS") for table in self.tables.values()
        ):
            raise ValueError(f"{self.store.folder} was not loaded match by match")
        make_folder(spark, self.ledger.path)
        run_concurrently(
            spark,
            [partial(table.clear, uncommitted_batch) for table in self.tables.values()],
        )

    def _steps(self, inbox: Inbox, waves: int) -> Iterator[Callable[[], object]]:
        pending = stage(
            inbox.manifest.join(self.ledger.read(), "match_id", "anti"), "pending"
        )
        inbox = replace(inbox, manifest=pending)
        lines, documents = run_concurrently(
            pending.sparkSession, [inbox.lines, inbox.documents]
        )
        statuses = stage(_validate_matches(pending, lines, documents), "verdicts")
        for wave in range(waves):
            wave_statuses = statuses.filter(_assign_wave(waves) == wave)
            if wave_statuses.isEmpty():
                continue
            batch = self.ledger.next_batch()
            valid_ids = wave_statuses.filter(F.col("status") == "loaded").select(
                "match_id"
            )
            valid_lines = join_lookup(
                lines, valid_ids, ["match_id"], "semi", spread_by="record.frame"
            )
            valid_documents = documents.join(valid_ids, "match_id", "semi")
            yield partial(self._write, batch, feed.build_fact_tables(valid_lines))
            yield partial(
                self._write, batch, metadata.build_dimension_tables(valid_documents)
            )
            yield partial(self.ledger.write, batch, wave_statuses)

    def _write(self, batch: int, tables: dict[str, DataFrame]) -> None:
        writes = [
            partial(self.tables[name].write, batch, df) for name, df in tables.items()
        ]
        run_concurrently(self.store.spark, writes)


def resume_strict_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load each manifest match atomically over two runs, and return the per-match report.

    The first run stops partway through the second wave, with its facts written but not committed
    to the ledger. The second run resumes from on-disk state only, as it would after a crash.
    """
    inbox = TableInbox.open(spark, folder)
    store = Store.for_output(spark, output, "strict-load")
    StrictLoad(store).run(inbox, waves=2, max_steps=STEPS_PER_WAVE + 1)
    resumed = StrictLoad(store)
    resumed.run(inbox, waves=2)
    return resumed.report()


def _assign_wave(waves: int) -> Column:
    return F.pmod(F.xxhash64("match_id"), F.lit(waves))


def _validate_matches(
    manifest: DataFrame, lines: DataFrame, documents: DataFrame
) -> DataFrame:
    """Accept a match if both files are present and fully valid, and the document has its ID."""
    feed_checks = lines.groupBy("match_id").agg(
        F.every(F.col("reason").isNull()).alias("feed_sound")
    )
    first_errors = (
        feed.filter_invalid(lines)
        .groupBy("match_id")
        .agg(F.min("line_no").alias("first_bad_line"))
    )
    document_checks = feed.filter_valid(documents).select(
        "match_id",
        (metadata.document_match_id() == F.col("match_id")).alias("own_document"),
    )
    status = F.when(F.col("feed_sound") & F.col("own_document"), "loaded").otherwise(
        "rejected"
    )
    return (
        manifest.join(feed_checks, "match_id", "left")
        .join(first_errors, "match_id", "left")
        .join(document_checks, "match_id", "left")
        .select("match_id", status.alias("status"), "first_bad_line")
    )
