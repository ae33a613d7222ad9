"""Streaming jobs over tracking lines and metadata documents.

Each class is a ``StreamingJob`` and needs its own store. The job functions replay an archived
inbox through them. Late data is never dropped, so there are no watermarks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pitchtrace.functions.geometry import length
from pitchtrace.operators.joins import join_lookup
from pitchtrace.operators.timeline import Timeline
from pitchtrace.sources import feed, metadata
from pitchtrace.sources.batch_tables import BatchTable, KeyedTable
from pitchtrace.sources.inbox import TableInbox, with_match_id
from pitchtrace.sources.schemas import STORE_TABLES
from pitchtrace.sources.store import FACT_TABLES, LINE_QUARANTINE, Store
from pitchtrace.streaming.replay import create_batch_writer, with_cached_batch, replay
from pitchtrace.tracking.frames import window_id
from pitchtrace.tracking.spacing import order_by_spread_desc
from pitchtrace.units import FPS, FRAME_KEY, WINDOW_KEY
from pitchtrace.workspace import run_concurrently

VERY_LATE_FRAMES = 5 * FPS

# Copies of a line are first deduplicated in this many salt buckets, then globally, to limit skew.
DEDUP_BUCKETS = 64


class TrackingIngest:
    """Loads lines into the two fact tables as they arrive, and quarantines invalid lines.

    Valid lines with identical text are deduplicated per match. The streaming state stores only a
    digest of each line.
    """

    def __init__(self, store: Store, manifest: DataFrame) -> None:
        self.store, self.manifest = store, manifest
        self.tables = {
            t: BatchTable(store, t, STORE_TABLES[t].toDDL()) for t in FACT_TABLES
        }
        self.tables[LINE_QUARANTINE] = BatchTable(
            store,
            LINE_QUARANTINE,
            "match_id string, file_name string, line_no bigint, line string, reason string",
        )

    def follow(self, lines: DataFrame) -> DataStreamWriter:
        match_lines = with_match_id(lines, self.manifest)
        parsed = feed.parse_lines(
            match_lines.withColumn("digest", F.unhex(F.sha2("line", 256)))
        )
        # Every invalid line is kept, so its line number is part of the deduplication key.
        invalid_line_no = F.when(F.col("reason").isNotNull(), F.col("line_no"))
        salted = parsed.withColumns(
            {"place": invalid_line_no, "lane": F.col("line_no") % DEDUP_BUCKETS}
        )
        dedup_key = ["match_id", "digest", "place"]
        deduplicated = salted.dropDuplicates([*dedup_key, "lane"]).dropDuplicates(
            dedup_key
        )
        return create_batch_writer(
            deduplicated, "append", self.store, with_cached_batch(self._write)
        )

    def read(self) -> DataFrame:
        """Return each match's row counts in the three tables and its highest loaded frame."""
        frames, objects, quarantined = (
            self.tables[table].read().groupBy("match_id")
            for table in ("timeframe", "trackable_object", LINE_QUARANTINE)
        )
        count_cols = ["frame_rows", "object_rows", "bad_lines"]
        return (
            frames.agg(
                F.count("*").alias("frame_rows"), F.max("frame").alias("last_frame")
            )
            .join(objects.agg(F.count("*").alias("object_rows")), "match_id", "left")
            .join(quarantined.agg(F.count("*").alias("bad_lines")), "match_id", "full")
            .fillna(0, count_cols)
            .select("match_id", *count_cols, "last_frame")
        )

    def _write(self, lines: DataFrame, batch_id: int) -> None:
        tables = feed.build_fact_tables(lines) | {
            LINE_QUARANTINE: feed.filter_invalid(lines)
        }
        writes = [
            partial(self.tables[name].write, batch_id, df)
            for name, df in tables.items()
        ]
        run_concurrently(lines.sparkSession, writes)


class CurrentStadiums:
    """Maintains one row per stadium, taken from its most recently delivered valid document."""

    def __init__(self, store: Store) -> None:
        schema = (
            "stadium_id bigint, name string, city string, capacity int,"
            " file_name string, modified_at timestamp, documents bigint"
        )
        self.store = store
        self.stadiums = KeyedTable(store, "current_stadiums", schema, ["stadium_id"])

    def follow(self, documents: DataFrame) -> DataStreamWriter:
        version = F.struct("modified_at", "file_name", "name", "city", "capacity")
        updates = (
            feed.filter_valid(metadata.parse_documents(documents))
            .select("modified_at", "file_name", "record.stadium.*")
            .dropna(subset="id")
            .groupBy(F.col("id").alias("stadium_id"))
            .agg(F.max(version).alias("newest"), F.count("*").alias("documents"))
            .select("stadium_id", "newest.*", "documents")
        )
        return create_batch_writer(updates, "update", self.store, self.stadiums.upsert)

    def read(self) -> DataFrame:
        return self.stadiums.read()


class FeedDelays:
    """Counts late and duplicate valid lines per feed. A file must arrive in line order.

    A line's delay is how far its frame lags behind the highest frame on any earlier line.
    """

    def __init__(self, store: Store) -> None:
        schema = (
            "file_name string, sound_lines bigint, frames bigint, late_lines bigint,"
            " very_late_lines bigint, max_delay bigint, last_line bigint, top_frame bigint"
        )
        self.store = store
        self.feeds = KeyedTable(store, "feed_delays", schema, ["file_name"])

    def follow(self, lines: DataFrame) -> DataStreamWriter:
        frames = feed.filter_valid(feed.parse_lines(lines)).select(
            "file_name", "line_no", "record.frame"
        )
        # State has one row per frame, to spread a busy feed across partitions, plus one per feed.
        grouped = frames.groupingSets(
            [["file_name", "frame"], ["file_name"]], "file_name", "frame"
        )
        updates = grouped.agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.count("*").alias("sound_lines"),
        )
        return create_batch_writer(
            updates, "update", self.store, with_cached_batch(self._write)
        )

    def read(self) -> DataFrame:
        duplicate_count = (F.col("sound_lines") - F.col("frames")).alias(
            "repeated_lines"
        )
        return self.feeds.read().select(
            "file_name",
            "sound_lines",
            duplicate_count,
            "late_lines",
            "very_late_lines",
            "max_delay",
        )

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        totals = updates.filter(F.col("frame").isNull()).drop("frame", "first_line")
        previous = self.feeds.read(
            before=batch_id, touched_by=totals.select("file_name")
        )

        # A frame's first line determines whether it is late; its last line has its maximum delay.
        boundary_lines = F.array_distinct(F.array("first_line", "last_line"))
        lines = updates.dropna(subset="frame").select(
            "file_name", "frame", F.posexplode(boundary_lines).alias("nth", "line_no")
        )
        new_lines = join_lookup(
            lines, previous.select("file_name", "last_line"), ["file_name"], "left"
        ).filter(F.col("last_line").isNull() | (F.col("line_no") > F.col("last_line")))
        # Represent all earlier lines as one row holding the previous metrics and highest frame.
        history = previous.withColumnsRenamed(
            {"last_line": "line_no", "top_frame": "frame"}
        )
        with_running_max = Timeline(["file_name"], axis="line_no").with_earlier_max(
            new_lines.unionByName(history, allowMissingColumns=True), "frame", "front"
        )

        delay = F.greatest(F.col("front") - F.col("frame"), F.lit(0))
        is_first = F.col("nth") == 0

        def accumulate_count(name: str, condition: Column) -> Column:
            return (F.coalesce(F.max(name), F.lit(0)) + F.count_if(condition)).alias(
                name
            )

        metrics = with_running_max.groupBy("file_name").agg(
            accumulate_count("frames", is_first),
            accumulate_count("late_lines", is_first & (delay > 0)),
            accumulate_count("very_late_lines", is_first & (delay > VERY_LATE_FRAMES)),
            F.max(F.greatest("max_delay", delay)).alias("max_delay"),
            F.max("frame").alias("top_frame"),
        )
        self.feeds.upsert(metrics.join(totals, "file_name"), batch_id)


class WindowSpreads:
    """Maintains the spread of every two-minute window, using only the first line of each frame.

    Each line is reduced to one number, and lines are aggregated by frame before the shuffle. Each
    window row stores its per-frame spreads, so a batch only re-aggregates the affected windows.
    """

    def __init__(self, store: Store, manifest: DataFrame) -> None:
        schema = (
            "match_id string, window_id bigint, total_distance double, initial_frame bigint,"
            " final_frame bigint, spreads array<struct<frame: bigint, spread: double>>"
        )
        self.store, self.manifest = store, manifest
        self.windows = KeyedTable(store, "window_spreads", schema, WINDOW_KEY)

    def follow(self, lines: DataFrame) -> DataStreamWriter:
        identified = F.filter(
            "record.data", lambda point: point["trackable_object"].isNotNull()
        )
        updates = (
            feed.filter_valid(feed.parse_lines(with_match_id(lines, self.manifest)))
            .select("match_id", "record.frame", "line_no", identified.alias("points"))
            .groupBy(*FRAME_KEY)
            .agg(
                F.min_by(_sum_pair_distances(F.col("points")), "line_no").alias(
                    "spread"
                )
            )
        )
        return create_batch_writer(
            updates, "update", self.store, with_cached_batch(self._write)
        )

    def read(self) -> DataFrame:
        """Return windows with an object pair. ``highest`` flags each match's top spread so far."""
        rank = F.row_number().over(
            Window.partitionBy("match_id").orderBy(*order_by_spread_desc())
        )
        windows_with_pairs = (
            self.windows.read().drop("spreads").dropna(subset="total_distance")
        )
        return windows_with_pairs.withColumn("highest", rank == 1)

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        new = updates.select(
            "match_id", window_id(), "frame", "spread", F.lit(True).alias("new")
        )
        previous = self.windows.read(
            before=batch_id, touched_by=new.select(*WINDOW_KEY)
        )
        existing = previous.select(
            *WINDOW_KEY, F.inline("spreads"), F.lit(False).alias("new")
        )
        frame_spread = F.when(F.col("spread").isNotNull(), F.struct("frame", "spread"))
        windows = (
            existing.unionByName(new)
            .repartition(*WINDOW_KEY)
            .groupBy(*WINDOW_KEY, "frame")
            .agg(F.max_by("spread", "new").alias("spread"))
            .groupBy(*WINDOW_KEY)
            .agg(
                F.sum("spread").alias("total_distance"),
                F.min(frame_spread["frame"]).alias("initial_frame"),
                F.max(frame_spread["frame"]).alias("final_frame"),
                F.collect_list(frame_spread).alias("spreads"),
            )
        )
        self.windows.upsert(windows, batch_id)


def stream_tracking_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream tracking lines into the fact tables exactly once and return a summary per match."""
    inbox = TableInbox.open(spark, folder)
    job = TrackingIngest(Store.for_output(spark, output, "live-facts"), inbox.manifest)
    return replay(job, [inbox.raw_lines()], order="line_no")


def stream_metadata_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream metadata documents into a table with one current row per stadium."""
    job = CurrentStadiums(Store.for_output(spark, output, "live-stadiums"))
    return replay(
        job, [Store(spark, folder).read("metadata_files")], order="modified_at"
    )


def stream_late_frames(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream tracking lines and count late and duplicate frames per feed."""
    job = FeedDelays(Store.for_output(spark, output, "live-delays"))
    return replay(job, [Store(spark, folder).read("tracking_lines")], order="line_no")


def stream_window_spread(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream tracking lines into the spread per two-minute window, flagging each match's widest."""
    inbox = TableInbox.open(spark, folder)
    job = WindowSpreads(Store.for_output(spark, output, "live-spread"), inbox.manifest)
    return replay(job, [inbox.raw_lines()], order="line_no")


def _sum_pair_distances(points: Column) -> Column:
    """Sum the pairwise distances between a line's distinct objects; null if fewer than two."""

    def add_distances_from(total: Column, a: Column) -> Column:
        def add_distance(acc: Column, b: Column) -> Column:
            is_pair = a["trackable_object"] < b["trackable_object"]
            return F.when(
                is_pair, acc + length(a["x"] - b["x"], a["y"] - b["y"])
            ).otherwise(acc)

        return F.aggregate(points, total, add_distance)

    object_ids = points["trackable_object"]
    has_pair = F.array_min(object_ids) < F.array_max(object_ids)
    return F.when(has_pair, F.aggregate(points, F.lit(0.0), add_distances_from))
