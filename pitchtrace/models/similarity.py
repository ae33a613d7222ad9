"""Similarity search over players and passages of play."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import cell
from pitchtrace.operators.neighbours import nearest_neighbours
from pitchtrace.operators.ranking import top_n_per_key
from pitchtrace.plans.tactics import count_frames_per_cell
from pitchtrace.sources.store import Store
from pitchtrace.tracking.ball_play import spells
from pitchtrace.tracking.lineups import (
    get_normalized_ball_positions,
    attacking_positions,
)
from pitchtrace.units import FPS
from pitchtrace.workspace import stage

PROFILE_METRES = 10
MIN_POSITIONS = 100
# Cell index ranges that cover the length and width of the pitch.
_GRID = {"cell_x": range(-6, 6), "cell_y": range(-4, 4)}

# A play is encoded as the ball's mean position in each of this many equal time segments.
PLAY_PARTS = 5
# Doubling a play's duration counts as much as offsetting its path by this many metres.
METRES_PER_DOUBLING = 3.0
_SPELL_JOIN_FRAMES = 10 * FPS


def approx_similar_players(
    spark: SparkSession, folder: str, top_n: int = 5
) -> DataFrame:
    """Find the ``top_n`` players with the most similar heatmaps to each player, for scouting.

    The search is exact, except that rare off-pitch cells are clamped to the nearest on-pitch cell.
    ``similarity`` is the exact cosine similarity of the two players' full heatmaps.
    """
    player_window = Window.partitionBy("trackable_object")
    frame_count = F.col("frames").cast("double")
    heatmaps = count_frames_per_cell(
        attacking_positions(Store(spark, folder)), PROFILE_METRES
    ).select(
        F.col("trackable_object").alias("item"),
        *_GRID,
        (
            frame_count / F.sqrt(F.sum(frame_count * frame_count).over(player_window))
        ).alias("weight"),
        F.sum("frames").over(player_window).alias("positions"),
    )
    eligible = heatmaps.filter(F.col("positions") >= MIN_POSITIONS)
    profiles = stage(eligible.drop("positions"), "profiles")

    # Clamping off-pitch cells can change the order, so fetch extra candidates for re-ranking.
    candidates = nearest_neighbours(
        stage(_build_profile_vectors(profiles), "vectors"), 3 * top_n
    )
    scored = (
        candidates.join(profiles, "item")
        .join(
            profiles.toDF("neighbour", *_GRID, "other_weight"),
            ["neighbour", *_GRID],
            "left",
        )
        .fillna(0.0, "other_weight")
        .groupBy(F.col("item").alias("trackable_object"), "neighbour")
        .agg(F.sum(F.col("weight") * F.col("other_weight")).alias("similarity"))
    )
    ranked = top_n_per_key(
        scored, ["trackable_object"], [F.desc("similarity"), "neighbour"], top_n
    )
    return ranked.select("trackable_object", "place", "neighbour", "similarity")


def find_similar_plays(spark: SparkSession, folder: str, top_n: int = 3) -> DataFrame:
    """For each possession spell, find the ``top_n`` most similar spells in other matches.

    Spells are compared by duration and by ball path, normalized by attack direction. ``distance``
    approximates the root mean square distance between the two paths in metres. The search is
    exact. A spell gets one row of nulls if its ball position or direction is never known, or if no
    other match has a spell to compare it with.
    """
    store = Store(spark, folder)
    spell_key = ["match_id", "first_frame", "last_frame"]
    spell_id = F.xxhash64(*spell_key).alias("item")
    spells_df = stage(spells(store.timeframe).select(spell_id, *spell_key), "spells")
    spell_lookup = spells_df.toDF(
        "neighbour", *(f"similar_{name}" for name in spell_key)
    )
    neighbours = nearest_neighbours(
        stage(_build_play_vectors(store, spells_df), "plays"), top_n
    ).join(spell_lookup, "neighbour")
    joined = spells_df.join(neighbours, "item", "left")
    return joined.select(*spell_key, "place", *spell_lookup.columns[1:], "distance")


def _build_profile_vectors(profiles: DataFrame) -> DataFrame:
    """Build unit vectors, so that the nearest neighbour has the highest cosine similarity."""
    x_idx, y_idx = (
        F.least(F.greatest(axis, F.lit(cells[0])), F.lit(cells[-1])) - cells[0]
        for axis, cells in _GRID.items()
    )
    indices = F.sequence(F.lit(0), F.lit(math.prod(map(len, _GRID.values())) - 1))
    vector = F.transform(
        indices, lambda idx: F.coalesce(F.col("weights")[idx], F.lit(0.0))
    )
    return (
        profiles.groupBy("item", (x_idx * len(_GRID["cell_y"]) + y_idx).alias("slot"))
        .agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("weight"))
        .groupBy("item")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "weight"))).alias(
                "weights"
            )
        )
        .select("item", F.col("item").alias("family"), vector.alias("vector"))
    )


def _build_play_vectors(store: Store, spells_df: DataFrame) -> DataFrame:
    """Build a feature ``vector`` for each spell in which the ball was detected."""
    frame = F.col("frame")
    first_frame = F.col("first_frame")
    last_frame = F.col("last_frame")
    bucket = F.explode(
        F.sequence(
            cell(first_frame, _SPELL_JOIN_FRAMES), cell(last_frame, _SPELL_JOIN_FRAMES)
        )
    )
    bucketed_spells = spells_df.withColumn("stretch", bucket)
    segment = F.floor(
        (frame - first_frame) * PLAY_PARTS / (last_frame - first_frame + 1)
    )
    segments = range(PLAY_PARTS)
    paths = (
        get_normalized_ball_positions(store)
        .withColumn("stretch", cell(frame, _SPELL_JOIN_FRAMES))
        .join(bucketed_spells, ["match_id", "stretch"])
        .filter(frame.between(first_frame, last_frame))
        .groupBy("item", "match_id", first_frame, last_frame)
        .agg(
            *(
                F.avg(F.when(segment == i, F.col(a))).alias(f"{a}{i}")
                for i in segments
                for a in "xy"
            )
        )
    )
    # Fill segments without a ball detection from the nearest segment that has one.
    path_features = [
        F.coalesce(*(f"{axis}{j}" for j in sorted(segments, key=lambda j: abs(j - i))))
        / math.sqrt(PLAY_PARTS)
        for i in segments
        for axis in "xy"
    ]
    vector = F.array(
        *path_features, F.log2(last_frame - first_frame + 1) * METRES_PER_DOUBLING
    )
    return paths.select(
        "item", F.col("match_id").alias("family"), vector.alias("vector")
    )
