"""Cross-match reports. Each pre-aggregates positions to a row or sketch per player."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import to_micrometres
from pitchtrace.operators.ranking import top_n_per_key
from pitchtrace.sources.store import Store
from pitchtrace.tracking.lineups import get_lineup_objects, get_object_teams
from pitchtrace.tracking.movement import (
    high_speed_distance,
    build_step_timeline,
    step_windows,
    steps,
    with_distance_and_speed,
)
from pitchtrace.tracking.positions import filter_identified, get_series_positions
from pitchtrace.units import OBJECT_KEY

ACUTE_DAYS = 7
CHRONIC_DAYS = 28

SPEED_QUANTILES = {"p50_kmh": 0.5, "p90_kmh": 0.9, "p99_kmh": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2**13 registers take at most 8 KB and give a standard error of about 1.1%.
SKETCH_BITS = 13


def season_intensity_leaders(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Rank the top ``count`` players in each competition edition by peak five-minute distance."""
    store = Store(spark, folder)
    peaks = (
        step_windows(store.detections)
        .groupBy(*OBJECT_KEY)
        .agg(F.max("window_distance").alias("peak_distance"))
        .join(get_lineup_objects(store.players), list(OBJECT_KEY), "semi")
        .join(
            store.matches.select("match_id", "competition_edition_id").dropna(),
            "match_id",
        )
    )
    negated_peak = (-to_micrometres(F.col("peak_distance"))).alias("shortfall")
    season_peaks = peaks.groupBy("competition_edition_id", "trackable_object").agg(
        F.min(F.struct(negated_peak, "match_id", "peak_distance")).alias("best"),
        F.count("*").alias("match_count"),
    )
    sort_columns = ["best.shortfall", "trackable_object"]
    return top_n_per_key(
        season_peaks, ["competition_edition_id"], sort_columns, count
    ).select(
        "competition_edition_id",
        "place",
        "trackable_object",
        "best.match_id",
        "best.peak_distance",
        "match_count",
    )


def distance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up distance by competition, edition and team, with subtotals at each ``level``."""
    store = Store(spark, folder)
    editions = store.matches.select(
        "match_id",
        F.col("competition_edition_competition_id").alias("competition_id"),
        F.col("competition_edition_id").alias("edition_id"),
    )
    player_distances = (
        steps(store.detections)
        .groupBy(*OBJECT_KEY)
        .agg(
            F.sum("distance").alias("total"), F.sum(high_speed_distance()).alias("fast")
        )
        .join(get_object_teams(store.players), list(OBJECT_KEY))
        .join(editions, "match_id", "left")
    )
    level = (
        F.when(F.grouping("team_id") == 0, "team")
        .when(F.grouping("edition_id") == 0, "edition")
        .when(F.grouping("competition_id") == 0, "competition")
        .otherwise("all")
    )
    totals = player_distances.rollup("competition_id", "edition_id", "team_id").agg(
        F.count_distinct("match_id").alias("match_count"),
        F.count_distinct("trackable_object").alias("player_count"),
        F.sum("total").alias("distance"),
        F.sum("fast").alias("high_speed_distance"),
        level.alias("level"),
    )
    return totals.select("level", *totals.columns[:-1])


def acute_chronic_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each player's rolling 7-day distance with their weekly average over 28 days.

    Returns one row per player for each UTC date on which they have movement data.
    """
    store = Store(spark, folder)
    epoch_day = F.floor(F.unix_seconds("date_time") / (24 * 3600)).cast("int")
    daily_distances = (
        steps(store.detections)
        .groupBy(*OBJECT_KEY)
        .agg(F.sum("distance").alias("distance"))
        .join(get_lineup_objects(store.players), list(OBJECT_KEY), "semi")
        .join(
            store.matches.select("match_id", epoch_day.alias("day")).dropna(),
            "match_id",
        )
        .groupBy("trackable_object", "day")
        .agg(F.sum("distance").alias("day_distance"))
    )
    player_window = Window.partitionBy("trackable_object").orderBy("day")
    acute_total, chronic_total = (
        F.sum("day_distance").over(player_window.rangeBetween(1 - window_days, 0))
        for window_days in (ACUTE_DAYS, CHRONIC_DAYS)
    )
    loads = daily_distances.select(
        "trackable_object",
        F.date_from_unix_date("day").alias("match_date"),
        "day_distance",
        acute_total.alias("acute"),
        (chronic_total / (CHRONIC_DAYS / ACUTE_DAYS)).alias("chronic"),
    )
    return loads.withColumn("ratio", F.try_divide("acute", "chronic"))


def approx_speed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate speed percentiles per object across all matches, including tracking jumps.

    The quantile summaries are mergeable, so the ball causes no skew despite being in every match.
    """
    timeline = build_step_timeline()
    positions = get_series_positions(
        filter_identified(Store(spark, folder).detections).drop("z"), timeline
    )
    speeds = timeline.trim(with_distance_and_speed(positions, timeline)).dropna(
        subset="kmh"
    )
    quantiles = F.percentile_approx(
        "kmh", list(SPEED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return speeds.groupBy("trackable_object").agg(
        F.count("*").alias("steps"),
        *(quantiles[index].alias(name) for index, name in enumerate(SPEED_QUANTILES)),
    )


def approx_ground_covered(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate how many distinct one-metre grid cells each object visited across all matches.

    The estimate uses a persisted ``ground_sketches`` table, to which new matches can be appended.
    """
    sketches = ground_sketches(Store(spark, folder).detections)
    store = Store.for_output(spark, output, "ground")
    return merge_ground_sketches(store.write("ground_sketches", sketches))


def ground_sketches(detections: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the one-metre grid cells visited per object and match."""
    cells = filter_identified(detections).select(
        *OBJECT_KEY, F.xxhash64(F.floor("x"), F.floor("y")).alias("square")
    )
    return cells.groupBy(*OBJECT_KEY).agg(
        F.hll_sketch_agg("square", SKETCH_BITS).alias("sketch")
    )


def merge_ground_sketches(sketches: DataFrame) -> DataFrame:
    """Merge ``ground_sketches`` per object. Duplicate matches are counted once."""
    return sketches.groupBy("trackable_object").agg(
        F.count_distinct("match_id").alias("match_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("cells"),
    )
