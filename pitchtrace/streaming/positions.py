"""Streaming jobs over detections and frames, which may be duplicated or arrive out of order.

Each class is a ``StreamingJob`` and needs its own store. The job functions replay a store through
them. State is kept per block of frames, and a batch only recomputes the affected blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pitchtrace.functions.geometry import cell
from pitchtrace.operators.joins import join_lookup
from pitchtrace.operators.ranking import first_row_per_value
from pitchtrace.operators.runs import find_block_segments, merge_run_segments
from pitchtrace.operators.timeline import Timeline
from pitchtrace.sources.batch_tables import BatchTable, Buckets, KeyedTable
from pitchtrace.sources.store import Store
from pitchtrace.streaming.replay import create_batch_writer, replay
from pitchtrace.tracking.movement import (
    is_valid_step,
    build_step_timeline,
    with_distance_and_speed,
)
from pitchtrace.tracking.positions import (
    DEDUP_ORDER,
    filter_identified_people,
    long_series,
    filter_identified,
    standing_rows,
)
from pitchtrace.units import (
    FIVE_MINUTES,
    FPS,
    FRAME_KEY,
    MINUTE,
    OBJECT_KEY,
    PERIOD_KEY,
    THIRD_METRES,
)

# An object that is off screen for longer than this many frames starts a new session.
SESSION_GAP = 3 * FPS

_BLOCK_KEY = (*OBJECT_KEY, "block")
_OBJECT_KEY_SCHEMA = "match_id string, trackable_object bigint"


class PlayerIntensity:
    """Maintains each person's step count, total distance and peak five-minute distance.

    Any position may be needed again when an adjacent one arrives late, which is too much data for
    streaming state. Positions are appended to a table instead, and each block records which batches
    contain its rows. Only the buckets for the block's match are re-read from those batches.
    """

    timeline = build_step_timeline(ahead=FIVE_MINUTES)
    buckets = Buckets("match_id", 16)

    def __init__(self, store: Store) -> None:
        position_schema = (
            f"{_OBJECT_KEY_SCHEMA}, frame bigint, track_id bigint, x double, y double"
        )
        metrics_schema = (
            f"{_OBJECT_KEY_SCHEMA}, steps bigint, distance double, peak_distance double,"
            " last_frame bigint"
        )
        self.store = store
        self.positions = BatchTable(store, "positions", position_schema)
        self.blocks = KeyedTable(
            store,
            "block_intensity",
            f"{metrics_schema}, block bigint, batches array<bigint>",
            _BLOCK_KEY,
        )
        self.players = KeyedTable(store, "player_intensity", metrics_schema, OBJECT_KEY)

    def follow(self, detections: DataFrame) -> DataStreamWriter:
        return create_batch_writer(
            filter_identified_people(detections), "append", self.store, self._write
        )

    def read(self) -> DataFrame:
        return self.players.read()

    def _write(self, detections: DataFrame, batch_id: int) -> None:
        partially_deduplicated = long_series(detections).route(
            detections, hot=standing_rows
        )
        self.positions.write(batch_id, partially_deduplicated, self.buckets)
        self.blocks.upsert(self._figures(self._touched_blocks(batch_id)), batch_id)
        players = (
            self.blocks.read(
                touched_by=self.blocks.changes(batch_id).select(*OBJECT_KEY)
            )
            .groupBy(*OBJECT_KEY)
            .agg(
                F.sum("steps").alias("steps"),
                F.sum("distance").alias("distance"),
                F.least(F.max("peak_distance"), F.sum("distance")).alias(
                    "peak_distance"
                ),
                F.max("last_frame").alias("last_frame"),
            )
        )
        self.players.upsert(players, batch_id, deleted=F.col("steps") == 0)

    def _touched_blocks(self, batch_id: int) -> DataFrame:
        """Return all rows received so far for the padded blocks affected by a batch."""
        new_positions = self.positions.read([batch_id])
        affected_keys = self.timeline.cut(new_positions).select(*_BLOCK_KEY).distinct()
        previous = self.blocks.read(before=batch_id, touched_by=affected_keys)
        batch_buckets = (
            previous.select(F.explode("batches"), self.buckets.number())
            .distinct()
            .collect()
        )
        blocks = self.timeline.cut(
            new_positions.unionByName(self.positions.read_buckets(batch_buckets))
        )
        return (
            join_lookup(blocks, affected_keys, _BLOCK_KEY, "semi")
            if batch_buckets
            else blocks
        )

    def _figures(self, blocks: DataFrame) -> DataFrame:
        timeline = self.timeline
        positions = first_row_per_value(blocks, "frame", timeline.window(*DEDUP_ORDER))
        is_block_step = is_valid_step() & (F.col("block") == timeline.block_at())
        # Keep rows without a valid step: a late correction can invalidate a block's only step.
        return (
            with_distance_and_speed(positions, timeline)
            .withColumn("distance", F.when(is_valid_step(), F.col("distance")))
            .withColumn("window", timeline.sum_between("distance", 0, FIVE_MINUTES))
            .groupBy(*_BLOCK_KEY)
            .agg(
                F.count_if(is_block_step).alias("steps"),
                F.sum(F.when(is_block_step, F.col("distance"))).alias("distance"),
                F.max(F.when(is_block_step, F.col("window"))).alias("peak_distance"),
                F.max(F.when(is_block_step, F.col("frame"))).alias("last_frame"),
                F.collect_set("batch").alias("batches"),
            )
        )


class VisibilitySessions:
    """Maintains each object's on-screen sessions. A late row can merge two sessions."""

    def __init__(self, store: Store) -> None:
        schema = f"{_OBJECT_KEY_SCHEMA}, first_frame bigint, last_frame bigint, frames bigint"
        self.store = store
        self.pieces = KeyedTable(
            store, "block_sessions", f"{schema}, block bigint", _BLOCK_KEY
        )
        self.sessions = KeyedTable(store, "visibility_sessions", schema, OBJECT_KEY)

    def follow(self, detections: DataFrame) -> DataStreamWriter:
        blocks = Timeline(OBJECT_KEY).cut(filter_identified(detections))
        updates = blocks.groupBy(*_BLOCK_KEY).agg(
            F.collect_set("frame").alias("frames")
        )
        return create_batch_writer(updates, "update", self.store, self._write)

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        frames = updates.select(*OBJECT_KEY, F.explode("frames").alias("frame"))
        frame_count = F.count("*").alias("frames")
        self.pieces.upsert(
            find_block_segments(frames, OBJECT_KEY, frame_count, max_gap=SESSION_GAP),
            batch_id,
        )

        segments = self.pieces.read(
            touched_by=self.pieces.changes(batch_id).select(*OBJECT_KEY)
        )
        sessions = (
            merge_run_segments(segments, OBJECT_KEY, SESSION_GAP)
            .groupBy(*OBJECT_KEY, "first_frame")
            .agg(
                F.max("last_frame").alias("last_frame"), F.sum("frames").alias("frames")
            )
        )
        self.sessions.upsert(sessions, batch_id)


class BallTerritory:
    """Counts the frames in which each side has the ball in each third of the pitch.

    Both streams are unioned and aggregated per block of frames. Unlike a stream-stream join, this
    deduplicates before the shuffle and keeps one state entry per minute, not several per frame.
    """

    keys = (*PERIOD_KEY, "possession_group", "third")

    def __init__(self, store: Store) -> None:
        schema = "match_id string, period int, possession_group string, third string, frames bigint"
        self.store = store
        self.blocks = KeyedTable(
            store, "block_territory", f"{schema}, block bigint", ["match_id", "block"]
        )
        self.counts = KeyedTable(store, "ball_territory", schema, self.keys)

    def follow(self, detections: DataFrame, timeframe: DataFrame) -> DataStreamWriter:
        x = F.col("x")
        third = F.when(x < -THIRD_METRES, "left").when(x > THIRD_METRES, "right")
        balls = detections.dropna(subset="z").select(
            *FRAME_KEY,
            F.struct("frame", third.otherwise("middle").alias("third")).alias("ball"),
        )
        states = timeframe.dropna(subset=["period", "possession_group"]).select(
            *FRAME_KEY, F.struct("frame", "period", "possession_group").alias("state")
        )
        updates = (
            balls.unionByName(states, allowMissingColumns=True)
            .groupBy("match_id", cell("frame", MINUTE).alias("block"))
            .agg(
                F.collect_set("ball").alias("balls"),
                F.collect_set("state").alias("states"),
            )
        )
        return create_batch_writer(updates, "update", self.store, self._write)

    def read(self) -> DataFrame:
        return self.counts.read()

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        def count_frames_in(third: str) -> Column:
            ball_frames = F.filter("balls", lambda ball: ball["third"] == third)[
                "frame"
            ]
            possession_frames = F.filter(
                "states",
                lambda state: (state["period"] == F.col("period"))
                & (state["possession_group"] == F.col("possession_group")),
            )["frame"]
            return F.size(F.array_intersect(ball_frames, possession_frames)).alias(
                third
            )

        thirds = ["left", "middle", "right"]
        possession_keys = F.array_distinct(
            F.transform("states", lambda state: state.dropFields("frame"))
        )
        grain = ["match_id", "block", "period", "possession_group"]
        blocks = updates.select("*", F.inline(possession_keys)).select(
            *grain, *map(count_frames_in, thirds)
        )
        frame_counts = blocks.unpivot(grain, thirds, "third", "frames")
        self.blocks.upsert(frame_counts.filter(F.col("frames") > 0), batch_id)

        match_blocks = self.blocks.read(
            touched_by=self.blocks.changes(batch_id).select("match_id")
        )
        self.counts.upsert(
            match_blocks.groupBy(*self.keys).agg(F.sum("frames").alias("frames")),
            batch_id,
        )


def stream_player_intensity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream detections into each person's total distance and peak five-minute distance."""
    job = PlayerIntensity(Store.for_output(spark, output, "live-intensity"))
    return replay(job, [Store(spark, folder).detections], order="frame")


def stream_visibility_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream detections into each object's on-screen sessions, with a three-second session gap."""
    job = VisibilitySessions(Store.for_output(spark, output, "live-sessions"))
    return replay(job, [Store(spark, folder).detections], order="frame")


def stream_ball_territory(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Combine the detection and frame streams to count possession frames by side and third."""
    store = Store(spark, folder)
    job = BallTerritory(Store.for_output(spark, output, "live-thirds"))
    return replay(job, [store.detections, store.timeframe], order="frame")
