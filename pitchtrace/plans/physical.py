"""Physical performance reports per player and match. Distances are sums of steps, in metres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import cell, to_micrometres
from pitchtrace.operators.runs import find_run_segments
from pitchtrace.operators.timeline import Timeline
from pitchtrace.sources.store import Store
from pitchtrace.tracking.frames import (
    get_frame_periods,
    get_frame_states,
    get_frames_in_play,
)
from pitchtrace.tracking.lineups import (
    get_lineup_objects,
    get_object_teams,
    with_possession_phase,
)
from pitchtrace.tracking.movement import (
    SPEED_ZONES,
    high_speed_distance,
    compute_padded_steps,
    speed_zone,
    build_step_timeline,
    steps,
)
from pitchtrace.units import FPS, FRAME_KEY, MINUTE, OBJECT_KEY
from pitchtrace.workspace import stage

SPRINT_MIN_STEPS = 10
QUARTER_MINUTES = 15

# An effort requires at least this absolute acceleration (m/s^2, measured over 0.5 s) for 0.3 s.
EFFORT_ACCELERATION = 3.0
EFFORT_SPAN_FRAMES = 5
EFFORT_MIN_FRAMES = 3


def player_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's tracked time, distance, work rate, top speed and team distance rank."""
    store = Store(spark, folder)
    totals = (
        steps(store.detections)
        .groupBy(*OBJECT_KEY)
        .agg(
            (F.count("*") / FPS).alias("seconds"),
            F.sum("distance").alias("distance"),
            F.max("kmh").alias("top_kmh"),
        )
    )
    lineups = get_lineup_objects(store.players).filter(F.col("team_id").isNotNull())
    team_window = Window.partitionBy("match_id", "team_id").orderBy(
        to_micrometres(F.col("distance")).desc()
    )
    return totals.join(lineups, list(OBJECT_KEY)).select(
        *OBJECT_KEY,
        "team_id",
        "player_id",
        "last_name",
        "seconds",
        "distance",
        (60 * F.col("distance") / F.col("seconds")).alias("metres_per_minute"),
        "top_kmh",
        F.rank().over(team_window).alias("team_rank"),
    )


def speed_zone_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate steps and distance by person, period and speed zone; period 0 is outside play."""
    store = Store(spark, folder)
    return (
        steps(store.detections)
        .join(get_frame_periods(store.timeframe), list(FRAME_KEY), "left")
        .fillna(0, "period")
        .groupBy(*OBJECT_KEY, "period", speed_zone(F.col("kmh")).alias("zone"))
        .agg(F.count("*").alias("steps"), F.sum("distance").alias("distance"))
    )


def distance_by_possession(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each player's steps and distance by their team's possession phase."""
    store = Store(spark, folder)
    totals = (
        steps(store.detections)
        .join(get_frame_states(store.timeframe), list(FRAME_KEY), "left")
        .groupBy(*OBJECT_KEY, "possession_group")
        .agg(F.count("*").alias("steps"), F.sum("distance").alias("distance"))
        .join(get_object_teams(store.players), list(OBJECT_KEY))
    )
    return (
        with_possession_phase(totals, store.matches)
        .groupBy(*OBJECT_KEY, "phase", "team_id")
        .agg(F.sum("steps").alias("steps"), F.sum("distance").alias("distance"))
    )


def sprint_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Return continuous sprints of at least one second, each with its preceding recovery time."""
    sprint_steps = steps(Store(spark, folder).detections).filter(
        F.col("kmh") >= SPEED_ZONES["sprint"]
    )
    agg_exprs = F.sum("distance").alias("distance"), F.max("kmh").alias("kmh")
    sprints = (
        find_run_segments(sprint_steps, OBJECT_KEY, *agg_exprs)
        .groupBy(*OBJECT_KEY, "first_frame")
        .agg(F.max("last_frame").alias("last_frame"), *agg_exprs)
        .filter(F.col("last_frame") - F.col("first_frame") + 1 >= SPRINT_MIN_STEPS)
    )
    with_previous_sprint = Timeline(OBJECT_KEY, axis="last_frame").with_previous(
        stage(sprints, "sprints")
    )
    return with_previous_sprint.select(
        *OBJECT_KEY,
        "first_frame",
        "last_frame",
        "distance",
        F.col("kmh").alias("top_kmh"),
        (F.col("first_frame") - F.col("previous_last_frame")).alias("recovery_frames"),
    )


def acceleration_efforts(spark: SparkSession, folder: str) -> DataFrame:
    """Count high-intensity accelerations and decelerations per person and match."""
    timeline = build_step_timeline(behind=EFFORT_SPAN_FRAMES + EFFORT_MIN_FRAMES)
    speed_delta = (
        F.col("distance") - timeline.value_at("distance", -EFFORT_SPAN_FRAMES)
    ) * FPS
    meets_threshold = to_micrometres(F.abs("acceleration")) >= to_micrometres(
        F.lit(EFFORT_ACCELERATION)
    )
    accelerations = (
        compute_padded_steps(Store(spark, folder).detections, timeline)
        .withColumn("acceleration", speed_delta / (EFFORT_SPAN_FRAMES / FPS))
        .dropna(subset="acceleration")
        .withColumn("effort", F.when(meets_threshold, F.signum("acceleration")))
        .withColumns(
            {
                "streak": timeline.sum_between("effort", 1 - EFFORT_MIN_FRAMES, 0),
                "longer_streak": timeline.sum_between("effort", -EFFORT_MIN_FRAMES, 0),
            }
        )
    )

    def count_efforts(sign: int) -> Column:
        """Count each effort once, at the frame where it first reaches the minimum duration."""
        meets_min_duration = F.col("streak") * sign == EFFORT_MIN_FRAMES
        return F.count_if(
            meets_min_duration & (F.col("longer_streak") * sign <= EFFORT_MIN_FRAMES)
        )

    return (
        timeline.trim(accelerations)
        .groupBy(*OBJECT_KEY)
        .agg(
            F.count("*").alias("measured_frames"),
            count_efforts(1).alias("accelerations"),
            count_efforts(-1).alias("decelerations"),
        )
    )


def running_by_quarter_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each person's distance and work rate into 15-minute buckets of the match.

    ``from_minute`` is the bucket's start on the match clock. Stoppage time gets its own bucket,
    and ``period`` separates first-half stoppage time from the start of the second half. If a
    frame has no valid timestamp, its clock is inferred from the rest of its period.
    """
    store = Store(spark, folder)
    bucket_start = cell("clock", QUARTER_MINUTES * MINUTE) * QUARTER_MINUTES
    frame_buckets = get_frames_in_play(store.timeframe, store.detections).withColumn(
        "from_minute", bucket_start
    )
    return (
        steps(store.detections)
        .join(frame_buckets, list(FRAME_KEY))
        .groupBy(*OBJECT_KEY, "period", "from_minute")
        .agg(
            (F.count("*") / FPS).alias("seconds"),
            F.sum("distance").alias("distance"),
            F.sum(high_speed_distance()).alias("high_speed_distance"),
            (F.avg("distance") * MINUTE).alias("metres_per_minute"),
        )
    )
