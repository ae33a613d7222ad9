"""Detect formations from the relative positions of outfield players."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchtrace.operators.joins import join_lookup
from pitchtrace.sources.store import Store
from pitchtrace.tracking.frames import get_frame_periods, window_id
from pitchtrace.tracking.lineups import (
    GOALKEEPER,
    get_object_teams,
    normalize_attack_direction,
)
from pitchtrace.tracking.positions import frame_positions, filter_identified_people
from pitchtrace.tracking.stints import STINT_KEY, stints
from pitchtrace.units import FIVE_MINUTES, FPS, FRAME_KEY, MINUTE
from pitchtrace.workspace import stage

OUTFIELDERS = 10

# Formation templates as (forward, lateral) offsets in metres from the team's centre.
# A position off the centre line is mirrored to give one player on each side.
_BACK_FOUR = [(-13, 7), (-9, 20)]
_BACK_THREE = [(-13, 0), (-12, 12)]
FORMATIONS = {
    "4-4-2": [*_BACK_FOUR, (0, 6), (4, 19), (14, 5)],
    "4-3-3": [*_BACK_FOUR, (-3, 0), (3, 10), (13, 19), (15, 0)],
    "4-2-3-1": [*_BACK_FOUR, (-3, 6), (8, 0), (8, 18), (17, 0)],
    "4-5-1": [*_BACK_FOUR, (-1, 0), (2, 9), (3, 20), (17, 0)],
    "3-5-2": [*_BACK_THREE, (-1, 22), (-2, 0), (4, 9), (16, 5)],
    "3-4-3": [*_BACK_THREE, (-1, 22), (0, 6), (13, 16), (16, 0)],
    "5-3-2": [*_BACK_THREE, (-10, 22), (1, 0), (3, 11), (15, 5)],
    "5-4-1": [*_BACK_THREE, (-10, 22), (1, 6), (4, 18), (16, 0)],
}

# Classifying a window requires MIN_PLAYERS outfielders, each detected in at least MIN_FRAMES.
MIN_PLAYERS = 8
MIN_FRAMES = 2 * FPS
# Minimum frames with team detections for a window to establish a formation change.
CHANGE_FRAMES = 2 * MINUTE

_WINDOW_KEY = ["match_id", "team_id", "period", "window_id"]
_WINDOW_FORMATION_SCHEMA = pa.schema(
    {
        "match_id": pa.string(),
        "team_id": pa.int64(),
        "first_frame": pa.int64(),
        "last_frame": pa.int64(),
        "frames": pa.int64(),
        "formation": pa.string(),
        "misfit": pa.float64(),
    }
)


def detect_formations(
    spark: SparkSession, folder: str, window_frames: int = FIVE_MINUTES
) -> DataFrame:
    """Detect each team's formation and when it changes during a match.

    Each window (five minutes by default) is matched to the nearest template in ``FORMATIONS``.
    Each row is a spell of consecutive windows with the same formation; if ``previous_formation``
    is not null, ``first_frame`` marks a change. Windows with insufficient data are forward-filled.
    ``misfit`` is the players' typical distance from the template, scaled by the team's spread.

    Every team in a tracked match has a row. If no window can be classified, its formation is null
    and ``reason`` is ``unknown_direction`` or ``too_little_seen``.
    """
    store = Store(spark, folder)
    outfield = (
        stints(store)
        .dropna(subset="team_id")
        .where(~F.col("role").eqNullSafe(GOALKEEPER))
    )
    outfield = stage(outfield.drop("role"), "outfielders")
    positions = frame_positions(filter_identified_people(store.detections)).join(
        get_frame_periods(store.timeframe), list(FRAME_KEY)
    )
    window_formations = (
        normalize_attack_direction(
            join_lookup(positions, outfield, STINT_KEY), F.col("direction")
        )
        .withColumn("window_id", window_id(window_frames))
        .groupBy(*_WINDOW_KEY)
        .applyInArrow(_classify_window, from_arrow_schema(_WINDOW_FORMATION_SCHEMA))
    )

    team_key = ["match_id", "team_id"]
    tracked_matches = store.detections.select("match_id").distinct()
    teams = (
        get_object_teams(store.players)
        .select(*team_key)
        .distinct()
        .join(tracked_matches, "match_id", "semi")
    )
    direction_counts = outfield.groupBy(*team_key).agg(
        F.count("direction").alias("directions")
    )
    null_reason = F.when(F.col("directions") == 0, "unknown_direction").otherwise(
        "too_little_seen"
    )
    return (
        teams.join(_merge_formation_spells(window_formations), team_key, "left")
        .join(direction_counts, team_key, "left")
        .withColumn("reason", F.when(F.col("formation").isNull(), null_reason))
        .fillna(1, "spell")
        .drop("directions")
    )


def _merge_formation_spells(window_formations: DataFrame) -> DataFrame:
    team_window = Window.partitionBy("match_id", "team_id").orderBy("first_frame")
    running_window = team_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = team_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    classified_frames = F.when(F.col("formation").isNotNull(), F.col("frames"))
    has_enough_frames = classified_frames >= F.least(
        F.max(classified_frames).over(full_window), F.lit(CHANGE_FRAMES)
    )
    filled_formation = F.coalesce(
        F.last("trusted", ignorenulls=True).over(running_window),
        F.first("trusted", ignorenulls=True).over(full_window),
    )
    with_trusted = window_formations.withColumn(
        "trusted", F.when(has_enough_frames, F.col("formation"))
    )
    filled = with_trusted.withColumn("formation", filled_formation)

    previous_formation = F.lag("formation").over(team_window)
    spells = (
        filled.withColumn("changed", previous_formation != F.col("formation"))
        .withColumn("spell", F.count_if("changed").over(team_window) + 1)
        .groupBy("match_id", "team_id", "spell", "formation")
        .agg(
            F.min("first_frame").alias("first_frame"),
            F.max("last_frame").alias("last_frame"),
            F.avg(F.when(F.col("trusted").isNotNull(), F.col("misfit"))).alias(
                "misfit"
            ),
        )
    )
    return spells.withColumn("previous_formation", previous_formation)


def _classify_window(rows: pa.Table) -> pa.Table:
    """Classify a team's formation in one window of at most one row per frame and listed player."""
    frames, object_ids, on_frames, off_frames = (
        rows[name].to_numpy()
        for name in ("frame", "trackable_object", "on_frame", "off_frame")
    )
    # Use only players on the pitch at the median frame, so a substitution is not counted twice.
    median_frame = np.median(frames)
    players, counts = np.unique(
        object_ids[(on_frames <= median_frame) & (median_frame < off_frames)],
        return_counts=True,
    )
    result = rows.slice(0, 1).to_pylist()[0] | {
        "first_frame": frames.min(),
        "last_frame": frames.max(),
        "frames": len(np.unique(frames)),
    }
    if np.count_nonzero(counts >= MIN_FRAMES) >= MIN_PLAYERS:
        mask = np.isin(object_ids, players)
        positions = np.column_stack([rows["x"], rows["y"]])
        slots = _standardise(
            _fit_player_slots(frames[mask], object_ids[mask], positions[mask])
        )
        templates = np.array(
            [
                _standardise(get_formation_template(formation))
                for formation in FORMATIONS
            ]
        )
        costs = _min_assignment_costs(
            np.square(slots[:, None, None] - templates).sum(axis=3)
        )
        result["formation"] = list(FORMATIONS)[costs.argmin()]
        result["misfit"] = np.sqrt(costs.min() / len(slots))
    return pa.Table.from_pylist([result], _WINDOW_FORMATION_SCHEMA)


def _fit_player_slots(
    frames: np.ndarray, object_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Fit each player's slot in the team by least squares on ``position = slot + frame shift``.

    Simple means are biased: the camera shows defenders when play is deep and forwards otherwise.
    """
    frame_idx, player_idx = (
        np.unique(ids, return_inverse=True)[1] for ids in (frames, object_ids)
    )
    observed = np.zeros((frame_idx.max() + 1, player_idx.max() + 1))
    grid = np.zeros((*observed.shape, 2))
    observed[frame_idx, player_idx], grid[frame_idx, player_idx] = 1, positions
    weights = observed / observed.sum(axis=1, keepdims=True)
    normal_matrix = np.diag(observed.sum(axis=0)) - observed.T @ weights
    offsets = grid.sum(axis=0) - weights.T @ grid.sum(axis=1)
    return np.linalg.lstsq(normal_matrix, offsets, rcond=1e-9)[0]


def get_formation_template(formation: str) -> np.ndarray:
    """Return the ten outfield positions of a formation."""
    return np.array(
        [(x, lateral) for x, y in FORMATIONS[formation] for lateral in sorted({-y, y})]
    )


def _standardise(points: np.ndarray) -> np.ndarray:
    return (points - points.mean(axis=0)) / np.maximum(points.std(axis=0), 1e-9)


def _min_assignment_costs(costs: np.ndarray) -> np.ndarray:
    """Return each formation's minimum assignment cost for ``costs[player, formation, position]``.

    Positions are shared only if a line-up has more players than positions, in which case all must
    be filled. Uses bitmask dynamic programming: players are assigned one at a time, keeping the
    lowest cost for each subset of positions.
    """
    subsets = np.arange(1 << OUTFIELDERS)
    position_bits = 1 << np.arange(OUTFIELDERS)
    in_subset = (subsets[:, None] & position_bits) > 0
    min_costs = np.tile(np.where(subsets == 0, 0.0, np.inf), (costs.shape[1], 1))
    for player_costs in costs:
        previous_costs = np.minimum(
            min_costs[:, subsets[:, None] & ~position_bits], min_costs[:, :, None]
        )
        min_costs = np.where(
            in_subset, previous_costs + player_costs[:, None], np.inf
        ).min(axis=2)
    return min_costs[:, in_subset.sum(axis=1) == min(len(costs), OUTFIELDERS)].min(
        axis=1
    )
