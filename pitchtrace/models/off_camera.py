"""Impute the positions of off-camera players."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.functions.gap_filling import CONTEXT_FRAMES, impute_positions
from pitchtrace.operators.hot_keys import HotKeys
from pitchtrace.operators.joins import join_lookup
from pitchtrace.operators.parcels import Parcels, as_lists, unpacked
from pitchtrace.operators.timeline import Timeline
from pitchtrace.sources.store import Store
from pitchtrace.tracking.frames import get_frame_carriers, get_frames_in_play
from pitchtrace.tracking.lineups import impute_lineups
from pitchtrace.tracking.positions import (
    get_ball_positions,
    crowded_frames,
    frame_positions,
    filter_identified_people,
)
from pitchtrace.tracking.stints import STINT_KEY, stints
from pitchtrace.units import FRAME_KEY, OBJECT_KEY, PERIOD_KEY
from pitchtrace.workspace import get_shuffle_partitions, stage, stage_all

# Metres a player shifts for each metre that the centroid of a frame's observations moves.
PLAY_SHIFT_FACTORS = {"x": 0.6, "y": 0.25}
# Weight of the prior (a player's mean slot over all matches), in current-match observations.
SLOT_PRIOR_FRAMES = 300
# Typical distance between the ball and its carrier.
CARRIER_METRES = 1.0
# Approximate maximum number of players imputed per task. Larger line-ups are split across tasks.
SQUAD_PLAYERS = 48

_TASK_KEY = (*PERIOD_KEY, "squad", "block")
_TIMELINE = Timeline(PERIOD_KEY, behind=CONTEXT_FRAMES, ahead=CONTEXT_FRAMES)
_ESTIMATE_COLUMNS = ("x", "y", "likely_error")
_MISSING_PLAYERS_TYPE = (
    "array<struct<trackable_object bigint, x double, y double, likely_error double>>"
)
_FILLED_SCHEMA = (
    "match_id string, block bigint, frame bigint, trackable_object bigint, player_id bigint,"
    " team_id bigint, x double, y double, observed boolean, likely_error double"
)


def estimate_off_camera_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return an observed or imputed position for every on-pitch player in every frame in play."""
    return full_positions(Store(spark, folder))


def full_positions(store: Store) -> DataFrame:
    """Return ``x`` and ``y`` per player and frame in play: recorded if ``observed``, else imputed.

    ``likely_error`` is in metres. The object id or team is null if no line-up provides it. Only
    observations are shuffled into blocks of frames. The more numerous estimates are generated
    after the shuffle; see ``pitchtrace.functions.gap_filling``.
    """
    filled = _SquadBlocks.of(store).apply(_fill_block, _FILLED_SCHEMA)
    real_object_id = F.nullif("trackable_object", _placeholder_object_id("player_id"))
    return (
        _TIMELINE.trim(filled)
        .drop("block")
        .withColumn("trackable_object", real_object_id)
    )


def with_missing_players(store: Store, points: DataFrame) -> DataFrame:
    """Join each track point to every ``trackable_object`` that is off camera in its frame.

    ``estimate`` holds the ``x``, ``y`` and ``likely_error`` from ``full_positions``. Points are
    shuffled to the imputation tasks, so estimates only need to be moved for skewed frames.
    """
    blocks = _SquadBlocks.of(store)

    def join_hot_frames(hot_points: DataFrame) -> DataFrame:
        missing = stage(
            blocks.missing_at(hot_points.select(*FRAME_KEY).distinct()),
            "missing-players",
        )
        return join_lookup(hot_points, missing, FRAME_KEY, spread_by="track_id")

    return crowded_frames(points).route(points, blocks.missing_at, join_hot_frames)


@dataclass(frozen=True)
class _SquadBlocks:
    """Observations (``sightings``) and player stints (``casts``) per squad and block of frames."""

    sightings: DataFrame
    casts: DataFrame

    @classmethod
    def of(cls, store: Store) -> _SquadBlocks:
        lineups = impute_lineups(store)
        object_id = F.coalesce("trackable_object", _placeholder_object_id("id"))
        lineups = lineups.withColumn("trackable_object", object_id)
        frames = get_frames_in_play(store.timeframe, store.detections)
        hot_frames = crowded_frames(filter_identified_people(store.detections))
        observations = frames.join(
            _get_observations(store, hot_frames), list(FRAME_KEY), "left"
        )
        observations, player_stints = stage_all(
            pictures=observations, stints=stints(store, lineups)
        )
        player_stints = stage(
            _assign_squads(_with_slots(player_stints, observations)), "cast"
        )

        block_keys = _TIMELINE.cut(observations).select(*PERIOD_KEY, "block").distinct()
        has_object = F.col("trackable_object") != _placeholder_object_id("player_id")
        block_stints = stage(block_keys, "blocks").join(player_stints, list(PERIOD_KEY))
        block_observations = _TIMELINE.cut(
            _with_squad(observations, player_stints, hot_frames)
        )
        return cls(
            block_observations, block_stints.withColumn("has_object", has_object)
        )

    def apply(
        self, func: Callable, schema: str, extra_input: Parcels | None = None
    ) -> DataFrame:
        """Call ``func`` with each task's key, observations, stints and any extra block input."""
        observations = Parcels(self.sightings, _TASK_KEY)
        rows, contents = observations.packed("sightings"), observations.contents
        extra_contents = extra_input and extra_input.contents
        if extra_input:
            task_keys = self.casts.select(*_TASK_KEY).distinct()
            extra_rows = extra_input.packed("visitors").join(
                task_keys, extra_input.keys
            )
            rows = rows.unionByName(extra_rows, allowMissingColumns=True)

        def process_group(
            key: tuple[pa.Scalar, ...], rows: pa.Table, cast: pa.Table
        ) -> pa.Table:
            extra_args = (
                [unpacked(rows["visitors"], extra_contents)] if extra_contents else []
            )
            return func(key, unpacked(rows["sightings"], contents), cast, *extra_args)

        # Aliasing assigns new column ids, avoiding ambiguity between the two sides of the cogroup.
        block_stints = self.casts.select(
            *(F.col(name).alias(name) for name in self.casts.columns)
        )
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        rows, block_stints = (
            df.repartition(num_partitions, *_TASK_KEY).groupBy(*_TASK_KEY)
            for df in (rows, block_stints)
        )
        return rows.cogroup(block_stints).applyInArrow(process_group, schema)

    def missing_at(self, points: DataFrame) -> DataFrame:
        """Compute ``with_missing_players`` for non-skewed frames, which have few points each."""
        block_points = Parcels(
            points.withColumn("block", _TIMELINE.block_at()), ["match_id", "block"]
        )
        point_type = points.drop("match_id").schema.simpleString()
        schema = f"match_id string, points array<{point_type}>, missing {_MISSING_PLAYERS_TYPE}"
        estimate = F.struct(*(f"player.{name}" for name in _ESTIMATE_COLUMNS)).alias(
            "estimate"
        )
        return (
            self.apply(_estimate_missing_in_block, schema, block_points)
            .select("match_id", "missing", F.inline("points"))
            .withColumn("player", F.explode("missing"))
            .select(*points.columns, "player.trackable_object", estimate)
        )


def _placeholder_object_id(player_id: str) -> Column:
    """Return a surrogate object id for a player without one. It matches no detection."""
    return F.xxhash64(F.lit("player"), player_id)


def _get_observations(store: Store, hot_frames: HotKeys) -> DataFrame:
    """Return known positions and frame centroids, placing undetected carriers at the ball."""
    ball_positions = get_ball_positions(store.detections)
    # Use the maximum track id so that any real detection takes precedence in deduplication.
    carriers = ball_positions.join(
        get_frame_carriers(store.timeframe), list(FRAME_KEY)
    ).select(
        *FRAME_KEY,
        F.col("carrier").alias("trackable_object"),
        F.lit(np.iinfo(np.int64).max).alias("track_id"),
        "x",
        "y",
        F.lit(False).alias("observed"),
    )
    detections = filter_identified_people(store.detections).withColumn(
        "observed", F.lit(True)
    )
    centroid_aggs = {f"centre_{a}": F.avg(a) for a in PLAY_SHIFT_FACTORS}
    positions = frame_positions(detections.unionByName(carriers), hot_frames)
    return hot_frames.with_aggregates(
        positions, FRAME_KEY, "trackable_object", **centroid_aggs
    )


def _assign_squads(cast: DataFrame) -> DataFrame:
    squad_counts = cast.groupBy(*PERIOD_KEY).agg(
        F.ceil(F.count("*") / SQUAD_PLAYERS).alias("squads")
    )
    squad = F.pmod(F.xxhash64("trackable_object"), "squads")
    return (
        cast.join(squad_counts, list(PERIOD_KEY))
        .withColumn("squad", squad)
        .drop("squads")
    )


def _with_squad(pictures: DataFrame, cast: DataFrame, hot_frames: HotKeys) -> DataFrame:
    """Add ``squad`` to the observations, looking it up only in periods with multiple squads."""
    hot_periods = HotKeys.find(cast, PERIOD_KEY, SQUAD_PLAYERS)

    def filter_to_lineup(hot_df: DataFrame) -> DataFrame:
        lineup_rows = join_lookup(hot_df, cast.select(*STINT_KEY), STINT_KEY, "semi")
        frames = hot_df.select(*PERIOD_KEY, "frame").distinct()
        return lineup_rows.unionByName(frames, allowMissingColumns=True)

    def assign_single_squad(rows: DataFrame) -> DataFrame:
        squad = F.lit(0).cast("bigint")
        player_count = F.lit(None).cast("bigint")
        observations = hot_frames.route(rows, hot=filter_to_lineup).select(
            *STINT_KEY, "frame", "x", "y", "observed"
        )
        return observations.withColumns({"squad": squad, "players": player_count})

    return hot_periods.route(
        pictures,
        assign_single_squad,
        lambda rows: _build_squad_observations(rows, hot_periods.split(cast)[1]),
    )


def _build_squad_observations(pictures: DataFrame, cast: DataFrame) -> DataFrame:
    """Return each squad's observations plus per-frame offset totals over all listed players."""
    slots = cast.select(*STINT_KEY, "squad", "slot_x", "slot_y")
    with_slots = join_lookup(pictures, slots, STINT_KEY, "left")
    totals = with_slots.groupBy(*PERIOD_KEY, "frame").agg(
        *(F.sum(F.col(axis) - F.col(f"slot_{axis}")).alias(axis) for axis in "xy"),
        F.count("squad").alias("players"),
    )
    squads = cast.select(*PERIOD_KEY, "squad").distinct()
    replicated_totals = join_lookup(
        totals.fillna(0, ["x", "y"]), squads, PERIOD_KEY, no_larger_than=cast
    )
    observations = with_slots.dropna(subset="squad").select(
        *STINT_KEY, "squad", "frame", "x", "y", "observed"
    )
    return observations.unionByName(replicated_totals, allowMissingColumns=True)


def _with_slots(cast: DataFrame, pictures: DataFrame) -> DataFrame:
    """Add each stint's slot: the player's expected position when play is at the centre spot.

    With fewer observations in a match, the estimate shrinks towards a prior: the player's mean
    slot across matches, falling back to the mean for their role.
    """
    offsets = stage(_sum_player_offsets(cast, pictures), "offsets")
    frame_count = F.col("frames")
    total_weight = frame_count + SLOT_PRIOR_FRAMES

    def compute_priors(key: str) -> DataFrame:
        """Average the slots per ``key``, weighting each player-match by at most one."""
        means = (
            (F.sum(F.col(a) / total_weight) / F.sum(frame_count / total_weight)).alias(
                a
            )
            for a in "xy"
        )
        return (
            offsets.filter("directed")
            .groupBy(key)
            .agg(F.struct(*means).alias(f"of_{key}"))
        )

    def estimate_slot(axis: str) -> Column:
        prior_mean = F.coalesce(
            f"of_trackable_object.{axis}", f"of_role.{axis}", F.lit(0.0)
        )
        weighted_prior = F.when(
            F.col("direction").isNotNull(), SLOT_PRIOR_FRAMES * prior_mean
        ).otherwise(0.0)
        return (
            (F.col(axis) + weighted_prior) / total_weight * _direction_or_default()
        ).alias(f"slot_{axis}")

    return (
        cast.join(offsets.drop("role"), list(OBJECT_KEY), "left")
        .join(compute_priors("trackable_object"), "trackable_object", "left")
        .join(compute_priors("role"), "role", "left")
        .fillna(0, ["frames", "x", "y"])
        .select(
            *STINT_KEY,
            "player_id",
            "team_id",
            "on_frame",
            "off_frame",
            estimate_slot("x"),
            estimate_slot("y"),
        )
    )


def _sum_player_offsets(cast: DataFrame, pictures: DataFrame) -> DataFrame:
    """Sum offsets from the centre of play per match and player, normalized by attack direction."""
    offsets = {
        a: F.col(a) - factor * F.col(f"centre_{a}")
        for a, factor in PLAY_SHIFT_FACTORS.items()
    }
    return (
        pictures.groupBy(*STINT_KEY)
        .agg(
            F.count("*").alias("frames"), *(F.sum(offsets[a]).alias(a) for a in offsets)
        )
        .join(cast, list(STINT_KEY))
        .groupBy(*OBJECT_KEY, "role")
        .agg(
            F.sum("frames").alias("frames"),
            F.every(F.col("direction").isNotNull()).alias("directed"),
            *(
                F.sum(F.col(axis) * _direction_or_default()).alias(axis)
                for axis in offsets
            ),
        )
    )


def _direction_or_default() -> Column:
    """Return the attack direction or, if unknown, an arbitrary one that must flip at half-time."""
    return F.coalesce("direction", F.when(F.col("period") == 2, -1).otherwise(1))


def _estimate_missing_in_block(
    key: tuple[pa.Scalar, ...], rows: pa.Table, cast: pa.Table, points: pa.Table
) -> pa.Table:
    """Return a row per frame in ``points`` with its points and the squad's ``missing`` players."""
    points = points.filter(points["frame"].is_valid()).sort_by("frame")
    frames, point_frame_idx = np.unique(points["frame"].to_numpy(), return_inverse=True)
    object_ids = cast.filter(cast["has_object"])["trackable_object"]
    is_requested = pc.field("frame").isin(frames) & pc.field("trackable_object").isin(
        object_ids
    )
    missing = (
        _fill_block(key, rows, cast)
        .filter(is_requested & ~pc.field("observed"))
        .sort_by("frame")
    )
    missing_frame_idx = np.searchsorted(frames, missing["frame"].to_numpy())
    return pa.table(
        {
            "match_id": pa.repeat(key[0], len(frames)),
            "points": as_lists(points, point_frame_idx, len(frames)),
            "missing": as_lists(
                missing.select(["trackable_object", *_ESTIMATE_COLUMNS]),
                missing_frame_idx,
                len(frames),
            ),
        }
    )


def _fill_block(key: tuple[pa.Scalar, ...], rows: pa.Table, cast: pa.Table) -> pa.Table:
    """Return a squad's known positions in a block, imputing the gaps for on-pitch players.

    Input rows with a non-null ``players`` count hold per-frame totals across multiple squads.
    """
    totals = rows.filter(rows["players"].is_valid()).sort_by("frame")
    frames, cast = np.unique(rows["frame"].to_numpy()), cast.sort_by("trackable_object")
    stint_idx = pc.index_in(
        rows["trackable_object"], cast["trackable_object"].combine_chunks()
    )
    known = rows.filter(stint_idx.is_valid())
    known_idx = (
        np.searchsorted(frames, known["frame"].to_numpy()),
        stint_idx.drop_null().to_numpy(),
    )
    positions = np.full((len(frames), len(cast), 2), np.nan)
    positions[known_idx] = np.column_stack([known["x"], known["y"]])
    observed = np.zeros(positions.shape[:2], bool)
    errors = np.zeros(positions.shape[:2])
    observed[known_idx] = known["observed"]

    on_frames = cast["on_frame"].to_numpy()
    off_frames = cast["off_frame"].to_numpy()
    on_pitch = (on_frames <= frames[:, None]) & (frames[:, None] < off_frames)
    is_active = on_pitch.any(axis=0)
    slots = np.column_stack([cast["slot_x"], cast["slot_y"]])
    if len(totals):
        frame_sums = np.column_stack([totals["x"], totals["y"], totals["players"]])
    else:
        player_counts = np.bincount(known_idx[0], minlength=len(frames))
        frame_sums = np.column_stack(
            [np.nansum(positions - slots, axis=1), player_counts]
        )
    positions[:, is_active], errors[:, is_active] = impute_positions(
        frames, positions[:, is_active], slots[is_active], frame_sums
    )
    on_pitch[known_idx], errors[known_idx] = True, np.where(
        observed[known_idx], 0, CARRIER_METRES
    )

    frame_idx, player_idx = np.nonzero(on_pitch)
    return pa.table(
        {
            "match_id": pa.repeat(key[0], len(frame_idx)),
            "block": pa.repeat(key[-1], len(frame_idx)),
            "frame": frames[frame_idx],
            **{
                c: cast[c].take(player_idx)
                for c in ("trackable_object", "player_id", "team_id")
            },
            "x": positions[frame_idx, player_idx, 0],
            "y": positions[frame_idx, player_idx, 1],
            "observed": observed[frame_idx, player_idx],
            "likely_error": errors[frame_idx, player_idx],
        }
    )
