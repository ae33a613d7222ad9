"""Pairwise distances between detected objects, and the time windows with the highest spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.functions import clock
from pitchtrace.functions.geometry import cell
from pitchtrace.operators.joins import join_lookup
from pitchtrace.operators.pairs import generate_pairs, aggregate_pair_distances
from pitchtrace.operators.peaks import find_earliest_peak
from pitchtrace.operators.ranking import top_n_per_key
from pitchtrace.operators.timeline import Timeline
from pitchtrace.sources.store import Store
from pitchtrace.tracking.frames import (
    get_frame_states,
    window_id,
    join_frame_attributes,
)
from pitchtrace.tracking.lineups import team_positions, with_possession_phase
from pitchtrace.tracking.movement import (
    is_valid_step,
    build_step_timeline,
    with_distance_and_speed,
)
from pitchtrace.tracking.positions import (
    crowded_frames,
    filter_identified_people,
    get_series_positions,
)
from pitchtrace.tracking.spacing import (
    SPREAD_TOLERANCE,
    compute_frame_spreads,
    to_labelled_points,
    order_by_spread_desc,
    window_spreads,
)
from pitchtrace.units import FPS, FRAME_KEY, TWO_MINUTES, WINDOW_KEY
from pitchtrace.workspace import stage

# Minimum standard deviation of both spread and speed for their correlation to be meaningful.
MIN_DEVIATION = 1e-4

# approx_window_spread samples one in every SAMPLE_STRIDE frames.
SAMPLE_STRIDE = 8
# Cap on the sampled fraction of a window's frames; excess sampled frames are discarded.
MAX_SAMPLE_SHARE = 0.25
# Maximum number of fallback frames for a window with no sampled frames.
SPARE_FRAMES = 30


def highest_spread_two_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the two-minute tumbling window with the highest spread in each match."""
    store = Store(spark, folder)
    return find_highest_spread_window(store.detections, store.timeframe, seconds=120)


def find_highest_spread_window(
    detections: DataFrame, timeframe: DataFrame, seconds: int
) -> DataFrame:
    """Find each match's tumbling window of ``seconds`` with the largest total pairwise distance.

    The initial timestamp comes from the window's first frame with a pair; the final timestamp is
    ``seconds`` later.
    """

    def get_initial_timestamps(frames: DataFrame) -> DataFrame:
        return frames.groupBy(*FRAME_KEY).agg(
            F.min("timestamp").alias("initial_timestamp")
        )

    peak_windows = top_n_per_key(
        window_spreads(detections, seconds * FPS),
        ["match_id"],
        order_by_spread_desc(),
        1,
    )
    return (
        join_frame_attributes(
            peak_windows.withColumn("frame", F.col("initial_frame")),
            timeframe,
            get_initial_timestamps,
        )
        .select(
            *WINDOW_KEY,
            F.col("total_distance").alias("max_distance"),
            "initial_frame",
            "final_frame",
            "initial_timestamp",
            clock.add_seconds(F.col("initial_timestamp"), seconds).alias(
                "final_timestamp"
            ),
        )
        .orderBy("match_id")
    )


def pair_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance between every pair of identified objects in each frame.

    Output size is quadratic in the objects per frame, so jobs that only need totals do not use it.
    """
    points = to_labelled_points(Store(spark, folder).detections)
    pairs = generate_pairs(points, FRAME_KEY, crowded_frames(points))
    return pairs.withColumnsRenamed({"label_a": "object_a", "label_b": "object_b"})


def sliding_highest_spread(
    spark: SparkSession, folder: str, frames: int = TWO_MINUTES
) -> DataFrame:
    """Find each match's highest-spread sliding window, starting at any frame with a pair."""
    end_offset = frames - 1
    timeline = Timeline(["match_id"], ahead=end_offset)
    windows = timeline.cut(
        compute_frame_spreads(Store(spark, folder).detections)
    ).select(
        *FRAME_KEY,
        "block",
        F.max("frame").over(timeline.up_to(end_offset)).alias("final_frame"),
        timeline.count_between("total_distance", 0, end_offset).alias("frames"),
        timeline.sum_between("total_distance", 0, end_offset).alias("max_distance"),
    )
    peak_windows = find_earliest_peak(
        timeline.trim(windows), ["match_id"], "max_distance", SPREAD_TOLERANCE
    )
    return peak_windows.select(
        "match_id",
        F.col("frame").alias("initial_frame"),
        "final_frame",
        "frames",
        "max_distance",
    )


def team_spread_by_possession(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean distance between team-mates per two-minute window and possession phase."""
    store = Store(spark, folder)
    hot_frames = crowded_frames(filter_identified_people(store.detections))
    points = to_labelled_points(team_positions(store, hot_frames), "team_id")
    totals = (
        aggregate_pair_distances(points, [*FRAME_KEY, "team_id"], hot_frames)
        .join(get_frame_states(store.timeframe), list(FRAME_KEY), "left")
        .groupBy("match_id", "team_id", window_id(), "possession_group")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum("total_distance").alias("total_distance"),
        )
    )
    return (
        with_possession_phase(totals, store.matches)
        .groupBy("match_id", "team_id", "window_id", "phase")
        .agg(
            F.sum("pairs").alias("pairs"),
            (F.sum("total_distance") / F.sum("pairs")).alias("mean_distance"),
        )
    )


def spread_intensity_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate people's mean pairwise distance with their mean speed over each match's frames."""
    detections = filter_identified_people(Store(spark, folder).detections)
    timeline = build_step_timeline()
    movements = timeline.trim(
        with_distance_and_speed(get_series_positions(detections, timeline), timeline)
    )
    mean_speed = F.avg(F.when(is_valid_step(), F.col("kmh"))).alias("kmh")
    frame_stats = (
        aggregate_pair_distances(
            to_labelled_points(movements, "kmh"),
            FRAME_KEY,
            crowded_frames(detections),
            mean_speed,
        )
        .withColumn("spread", F.col("total_distance") / F.col("pairs"))
        .dropna(subset="kmh")
    )
    stddevs = F.stddev_pop("spread"), F.stddev_pop("kmh")
    can_correlate = (F.count("*") >= 3) & (F.least(*stddevs) >= MIN_DEVIATION)
    correlation = F.try_divide(F.covar_pop("spread", "kmh"), stddevs[0] * stddevs[1])
    return frame_stats.groupBy("match_id").agg(
        F.count("*").alias("frames"),
        F.avg("spread").alias("mean_spread"),
        F.avg("kmh").alias("mean_kmh"),
        F.when(can_correlate, correlation).alias("correlation"),
    )


def approx_window_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each two-minute window's mean pairwise distance from an eighth of its frames.

    Stratified sampling picks one of every eight consecutive frames, which suits smooth movement
    and avoids aliasing with gaps in the feed. Windows with no sampled frames use fallback frames.
    All pairs in a selected frame are included, and only points from sampled and fallback frames
    are collected into arrays.
    """
    points = to_labelled_points(Store(spark, folder).detections)
    sample_offset = F.hash("match_id", cell("frame", SAMPLE_STRIDE))
    is_sampled = F.pmod(F.col("frame") + sample_offset, F.lit(SAMPLE_STRIDE)) == 0

    def collect_in_hash_order(*columns: str) -> Column:
        return F.sort_array(
            F.collect_list(F.struct(F.hash("frame").alias("draw"), *columns))
        )

    fallback = F.when(
        F.count_if(is_sampled) == 0,
        F.slice(collect_in_hash_order("frame")["frame"], 1, SPARE_FRAMES),
    )
    counts = stage(
        points.groupBy(*FRAME_KEY)
        .agg((F.min("label") < F.max("label")).alias("has_pair"))
        .filter("has_pair")
        .groupBy("match_id", window_id())
        .agg(
            F.count("*").alias("frames"),
            F.count_if(is_sampled).alias("drawn"),
            fallback.alias("spare"),
        ),
        "window-frames",
    )
    fallback_frames = counts.select("match_id", F.explode("spare").alias("frame"))
    flagged = join_lookup(
        points, fallback_frames.withColumn("spare", F.lit(True)), FRAME_KEY, "left"
    )
    sampled = flagged.filter(is_sampled | F.col("spare")).drop("spare")
    windows = (
        aggregate_pair_distances(sampled, FRAME_KEY, crowded_frames(sampled))
        .groupBy("match_id", window_id())
        .agg(collect_in_hash_order("pairs", "total_distance").alias("used"))
        .join(counts, list(WINDOW_KEY))
    )
    capped_size = F.greatest(
        F.least("drawn", F.floor(F.col("frames") * MAX_SAMPLE_SHARE)), F.lit(1)
    )
    sample_size = F.when(F.col("drawn") > 0, capped_size).otherwise(F.size("used"))
    total_distance, pair_count = (
        F.aggregate(
            F.slice(f"used.{name}", 1, sample_size), F.lit(0.0), lambda acc, x: acc + x
        )
        for name in ("total_distance", "pairs")
    )
    return windows.select(
        *WINDOW_KEY,
        "frames",
        sample_size.alias("sampled_frames"),
        (total_distance / pair_count).alias("mean_distance"),
    )
