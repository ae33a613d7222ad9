"""Tracking data quality reports that help users decide which results are reliable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchtrace.functions import clock
from pitchtrace.functions.geometry import polygon_area, polygon_contains
from pitchtrace.operators.joins import join_lookup
from pitchtrace.operators.pairs import aggregate_pair_distances
from pitchtrace.operators.ranking import first_row_per_value, lowest
from pitchtrace.operators.runs import find_block_segments, find_run_segments
from pitchtrace.operators.timeline import Timeline
from pitchtrace.sources.schemas import CORNER_COLUMNS
from pitchtrace.sources.store import Store
from pitchtrace.tracking.frames import get_frame_periods
from pitchtrace.tracking.lineups import get_lineup_objects
from pitchtrace.tracking.movement import MAX_BALL_KMH, with_distance_and_speed
from pitchtrace.tracking.positions import (
    crowded_frames,
    frame_positions,
    filter_identified_people,
    long_series,
    filter_identified,
)
from pitchtrace.tracking.stints import STINT_KEY, stints
from pitchtrace.units import FPS, FRAME_KEY, OBJECT_KEY, PERIOD_KEY, TRACK_KEY
from pitchtrace.workspace import stage


def match_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the frames per match that have detections, a ball, a timestamp and a timeframe row."""
    store = Store(spark, folder)
    detection_counts = store.detections.groupBy(*FRAME_KEY).agg(
        F.count("*").alias("objects"),
        F.count("z").alias("balls"),
        F.count_if(F.col("trackable_object").isNull()).alias("anonymous"),
    )
    clock_counts = store.timeframe.groupBy(*FRAME_KEY).agg(
        F.count("timestamp").alias("clocks")
    )
    return (
        detection_counts.join(clock_counts, list(FRAME_KEY), "full")
        .fillna(0, ["objects", "anonymous"])
        .groupBy("match_id")
        .agg(
            F.min("frame").alias("first_frame"),
            F.max("frame").alias("last_frame"),
            F.count("*").alias("frames"),
            F.count_if(F.col("objects") > 0).alias("object_frames"),
            F.count_if(F.col("balls") > 0).alias("ball_frames"),
            F.count_if(F.col("clocks") > 0).alias("clock_frames"),
            F.count_if(F.col("clocks").isNull()).alias("orphan_frames"),
            F.sum("objects").alias("object_rows"),
            F.sum("anonymous").alias("anonymous_rows"),
        )
    )


def frame_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """List the frame ranges without detections within each match.

    ``empty_frames`` arrived with no detections (e.g. replays); ``lost_frames`` never arrived.
    """
    store = Store(spark, folder)
    frames = (
        store.detections.select(*FRAME_KEY, F.col("frame").alias("seen"))
        .unionByName(store.timeframe.select(*FRAME_KEY), allowMissingColumns=True)
        .groupBy(*FRAME_KEY)
        .agg(F.max("seen").alias("seen"))
    )
    # Each group spans from one frame with detections (exclusive) to the next (inclusive).
    gaps = (
        Timeline(["match_id"])
        .with_earlier_max(frames, "seen", "last_seen")
        .groupBy("match_id", (F.col("last_seen") + 1).alias("first_frame"))
        .agg(
            (F.max("seen") - 1).alias("last_frame"),
            F.count_if(F.col("seen").isNull()).alias("empty_frames"),
        )
    )
    gap_length = F.col("last_frame") - F.col("first_frame") + 1
    return gaps.filter(gap_length > 0).withColumn(
        "lost_frames", gap_length - F.col("empty_frames")
    )


def clock_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the frames in each period where the match clock drifts from the elapsed video time."""
    timestamps = (
        Store(spark, folder)
        .timeframe.select(
            *PERIOD_KEY,
            "frame",
            clock.valid_clock_or_null(F.col("timestamp")).alias("timestamp"),
        )
        .dropna()
        .groupBy(*PERIOD_KEY, "frame")
        .agg(F.min("timestamp").alias("timestamp"))
    )
    current_ms, previous_ms = (
        clock.to_milliseconds(F.col(name))
        for name in ("timestamp", "previous_timestamp")
    )
    drift = (
        current_ms
        - previous_ms
        - (F.col("frame") - F.col("previous_frame")) * (1000 // FPS)
    )
    return (
        Timeline(PERIOD_KEY)
        .with_previous(timestamps, "timestamp")
        .select(
            *timestamps.columns,
            "previous_frame",
            "previous_timestamp",
            drift.alias("drift_ms"),
        )
        .filter(F.col("drift_ms") != 0)
    )


def identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find frame ranges where an object has concurrent tracks, with their maximum separation."""
    points = filter_identified(Store(spark, folder).detections).select(
        *FRAME_KEY, "trackable_object", F.col("track_id").alias("label"), "x", "y"
    )
    hot_frames = crowded_frames(points)
    position_key = [*OBJECT_KEY, "frame"]
    run_key = [*OBJECT_KEY, "first_frame"]
    candidates = stage(
        hot_frames.route(points, calm=_filter_multi_track_points), "suspects"
    )
    segments = find_run_segments(
        aggregate_pair_distances(candidates, position_key, hot_frames),
        OBJECT_KEY,
        F.collect_list(F.struct("frame", "longest")).alias("frames"),
    )
    conflicts = segments.select(*run_key, F.inline("frames"))
    return (
        join_lookup(
            candidates,
            conflicts,
            position_key,
            spread_by="label",
            no_larger_than=candidates,
        )
        .groupBy(*run_key)
        .agg(
            F.max("frame").alias("last_frame"),
            F.count_distinct("label").alias("tracks"),
            F.max("longest").alias("max_separation"),
        )
    )


def track_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each track's frame range, main identity, identity switches and position jumps."""
    object_id = F.col("trackable_object")
    timeline = Timeline(TRACK_KEY, behind=1)
    preceding_rows = timeline.window().rowsBetween(Window.unboundedPreceding, -1)
    points = _deduplicate_track_points(
        Store(spark, folder).detections.drop("z"), timeline
    )
    blocks = points.withColumn(
        "was", F.last(object_id, ignorenulls=True).over(preceding_rows)
    )
    block_stats = (
        timeline.trim(with_distance_and_speed(blocks, timeline))
        .groupBy(*TRACK_KEY, "block", object_id)
        .agg(
            F.min("frame").alias("first_frame"),
            F.max("frame").alias("last_frame"),
            F.count("*").alias("frames"),
            F.count_if(object_id != F.col("was")).alias("switches"),
            F.count_if(F.col("kmh") > MAX_BALL_KMH).alias("jumps"),
            F.some(F.col("was").isNull()).alias("opens_block"),
        )
    )

    # Compare each block's first identity with the last known identity from preceding blocks.
    track_window = Window.partitionBy(*TRACK_KEY)
    preceding_blocks = track_window.orderBy("block").rangeBetween(
        Window.unboundedPreceding, -1
    )
    previous_id = F.max_by(
        object_id, F.when(object_id.isNotNull(), F.col("last_frame"))
    ).over(preceding_blocks)
    is_boundary_switch = (
        F.col("block").isNotNull() & F.col("opens_block") & (object_id != previous_id)
    )
    flagged = block_stats.withColumn("enters_switched", is_boundary_switch)
    weighted = flagged.withColumn(
        "weight", F.sum("frames").over(Window.partitionBy(*TRACK_KEY, object_id))
    )
    sort_key = F.when(object_id.isNotNull(), F.struct(-F.col("weight"), object_id))
    return weighted.groupBy(*TRACK_KEY).agg(
        F.min("first_frame").alias("first_frame"),
        F.max("last_frame").alias("last_frame"),
        F.sum("frames").alias("frames"),
        F.sum(F.when(object_id.isNull(), F.col("frames")).otherwise(0)).alias(
            "anonymous_frames"
        ),
        F.min_by(object_id, sort_key).alias("main_object"),
        (F.sum("switches") + F.count_if("enters_switched")).alias("identity_switches"),
        F.sum("jumps").alias("jumps"),
    )


def lineup_tracking_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the detected objects in each match against its lineups, referees and ball.

    A detected object is a ``player``, ``ball``, ``referee`` or ``unknown``. A lineup player who was
    never detected is ``not_seen`` if they played, otherwise ``bench``.
    """
    store = Store(spark, folder)
    # Count distinct frames with 64-bit bitmaps to reduce the number of shuffled rows.
    frame_counts = (
        store.detections.groupBy(*OBJECT_KEY, F.shiftright("frame", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(frame & 63)))").alias("bits"))
        .groupBy(*OBJECT_KEY)
        .agg(F.sum(F.bit_count("bits")).alias("frames"))
    )
    tracked_matches = store.detections.select("match_id").distinct()
    lineups = (
        get_lineup_objects(store.players)
        .join(tracked_matches, "match_id", "semi")
        .select(*OBJECT_KEY, F.col("start_time").isNotNull().alias("played"))
    )
    object_id = F.col("trackable_object")
    detected = F.col("frames").isNotNull()
    played = F.col("played")
    status = (
        F.when(~detected, F.when(played, "not_seen").otherwise("bench"))
        .when(played.isNotNull(), "player")
        .when(object_id == F.col("ball_trackable_object"), "ball")
        .when(F.array_contains("referees.trackable_object", object_id), "referee")
        .otherwise("unknown")
    )
    return (
        filter_identified(frame_counts)
        .join(lineups, list(OBJECT_KEY), "full")
        .join(store.matches, "match_id", "left")
        .select(
            *OBJECT_KEY,
            status.alias("status"),
            F.coalesce("frames", F.lit(0)).alias("frames"),
        )
    )


def camera_view_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the area of the camera view in each frame and count the detections outside it."""
    store = Store(spark, folder)
    views = lowest(
        store.timeframe.dropna(subset=CORNER_COLUMNS), FRAME_KEY, CORNER_COLUMNS
    )
    corners = [
        (F.col(x), F.col(y)) for x, y in zip(CORNER_COLUMNS[::2], CORNER_COLUMNS[1::2])
    ]
    hot_frames = crowded_frames(store.detections)
    # Deduplication reuses the shuffle by frame that the join already requires.
    detections = hot_frames.route(
        store.detections,
        calm=lambda df: df.repartition(*FRAME_KEY).distinct(),
        hot=lambda df: df.distinct(),
    )
    counts = (
        hot_frames.join(detections, views, "inner", spread_by="track_id")
        .groupBy(*FRAME_KEY)
        .agg(
            F.count("*").alias("detections"),
            F.count_if(~polygon_contains(corners, (F.col("x"), F.col("y")))).alias(
                "outside"
            ),
        )
    )
    return (
        views.join(counts, list(FRAME_KEY), "left")
        .select(
            *FRAME_KEY,
            polygon_area(corners).alias("view_area"),
            "detections",
            "outside",
        )
        .fillna(0, ["detections", "outside"])
    )


def player_screen_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each player's time on the pitch in which they were detected.

    This indicates how much their distance is underestimated. Only recorded in-play frames count.
    ``stray_frames`` are frames with a detection while the lineup has the player off the pitch.
    """
    store = Store(spark, folder)
    player_stints = stage(stints(store).dropna(subset="team_id"), "stints")
    periods = get_frame_periods(store.timeframe)
    frame = F.col("frame")
    on_frame = F.col("on_frame")
    off_frame = F.col("off_frame")

    overlap = F.least(F.col("last_frame") + 1, off_frame) - F.greatest(
        "first_frame", on_frame
    )
    expected_counts = (
        join_lookup(
            find_block_segments(periods, PERIOD_KEY),
            player_stints,
            PERIOD_KEY,
            spread_by="first_frame",
        )
        .groupBy(*OBJECT_KEY, "team_id")
        .agg(F.sum(F.greatest(overlap, F.lit(0))).alias("frames_on_pitch"))
    )
    is_on_pitch = (on_frame <= frame) & (frame < off_frame)
    positions = frame_positions(filter_identified_people(store.detections)).join(
        periods, list(FRAME_KEY)
    )
    detected_counts = (
        join_lookup(positions, player_stints, STINT_KEY)
        .groupBy(*OBJECT_KEY)
        .agg(
            F.count_if(is_on_pitch).alias("frames_seen"),
            F.count_if(~is_on_pitch).alias("stray_frames"),
        )
    )
    return (
        expected_counts.join(detected_counts, list(OBJECT_KEY), "left")
        .fillna(0, ["frames_seen", "stray_frames"])
        .filter(F.col("frames_on_pitch") + F.col("stray_frames") > 0)
        .withColumn("share", F.try_divide("frames_seen", "frames_on_pitch"))
    )


def _filter_multi_track_points(points: DataFrame) -> DataFrame:
    """Keep points whose object has multiple tracks in the frame, to avoid collecting all points."""
    object_window = (
        Window.partitionBy(*FRAME_KEY).orderBy("trackable_object").rangeBetween(0, 0)
    )
    has_multiple_tracks = F.min("label").over(object_window) < F.max("label").over(
        object_window
    )
    return (
        points.withColumn("several", has_multiple_tracks)
        .filter("several")
        .drop("several")
    )


def _deduplicate_track_points(detections: DataFrame, timeline: Timeline) -> DataFrame:
    """Keep the first row per track and frame by coordinates, then object ID, in timeline blocks."""
    sort_columns = ["x", "y", "trackable_object"]

    def deduplicate_and_split(df: DataFrame) -> DataFrame:
        return timeline.cut(
            lowest(df, [*TRACK_KEY, "frame"], sort_columns, nullable=sort_columns[-1:])
        )

    long_tracks = long_series(detections, TRACK_KEY)
    blocks = long_tracks.route(detections, timeline.whole, deduplicate_and_split)
    return first_row_per_value(
        blocks, "frame", timeline.window(*map(F.asc_nulls_last, sort_columns))
    )
