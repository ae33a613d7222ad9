"""Attacking and defensive metrics: passes, final-third entries, line height and ball recoveries.

Coordinates are normalised so that the team in question attacks towards +x, with +y on its left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import length, to_micrometres, segment_distance
from pitchtrace.operators.joins import join_lookup
from pitchtrace.operators.runs import find_run_segments
from pitchtrace.operators.timeline import Timeline
from pitchtrace.sources.store import Store
from pitchtrace.tracking.ball_play import carrier_changes
from pitchtrace.tracking.frames import get_frame_states
from pitchtrace.tracking.lineups import (
    GOALKEEPER,
    get_positions_with_carrier,
    get_normalized_ball_positions,
    attacking_positions,
    with_possession_phase,
)
from pitchtrace.tracking.movement import MAX_BALL_KMH
from pitchtrace.tracking.positions import crowded_frames, filter_identified_people
from pitchtrace.units import (
    FPS,
    FRAME_KEY,
    METRES_PER_FRAME_TO_KMH,
    PERIOD_KEY,
    THIRD_METRES,
)
from pitchtrace.workspace import stage

# Frames at most this far apart count as continuous play, allowing one second of missing data.
MAX_GAP_FRAMES = FPS + 1

# The ball exits the final third once it is this far behind the boundary.
EXIT_METRES = 1.0

# An opponent within this distance of a passing lane blocks it.
BLOCKING_METRES = 2.0

# Half-width of the centre lane, which is as wide as the goal area.
LANE_METRES = 9.16

# Minimum number of a team's outfield players detected in a frame to measure its defensive line.
LINE_PLAYERS = 5

# A recovery within this many frames counts as a counter-press.
COUNTER_PRESS_FRAMES = 5 * FPS


def pass_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return passes whose passer and receiver were both detected, with start and end positions.

    ``progress`` is the distance gained towards the opponents' goal. ``bypassed`` counts opponents
    who were ahead of the passer but short of the reception point when the pass was played.
    """
    store = Store(spark, folder)
    changes = stage(carrier_changes(store.timeframe), "carrier-changes")
    endpoints = F.array("from_frame", "to_frame")
    pass_frames = changes.select("match_id", F.explode(endpoints).alias("frame"))
    positions = stage(attacking_positions(store, at=pass_frames), "pass-moments")

    def alias_positions(prefix: str, frame_col: str) -> DataFrame:
        selected = positions.select(*FRAME_KEY, "trackable_object", "team_id", "x", "y")
        aliases = (f"{prefix}_{name}" for name in ("object", "team", "x", "y"))
        return selected.toDF("match_id", frame_col, *aliases)

    dx = F.col("to_x") - F.col("from_x")
    dy = F.col("to_y") - F.col("from_y")
    passes = (
        changes.join(
            alias_positions("from", "from_frame"),
            ["match_id", "from_frame", "from_object"],
        )
        .join(alias_positions("to", "to_frame"), ["match_id", "to_frame", "to_object"])
        .filter(F.col("from_team") == F.col("to_team"))
        .select(
            *changes.columns,
            F.col("from_team").alias("team_id"),
            *(f"{prefix}_{axis}" for prefix in ("from", "to") for axis in ("x", "y")),
            length(dx, dy).alias("length"),
            dx.alias("progress"),
        )
    )
    # Opponents' coordinates are normalised to the opposite direction, so negate x.
    opponent_x = -F.col("other_x")
    is_opponent = F.col("other_team") != F.col("team_id")
    is_bypassed = (
        is_opponent & (opponent_x > F.col("from_x")) & (opponent_x < F.col("to_x"))
    )
    pass_players = passes.join(
        alias_positions("other", "from_frame"), ["match_id", "from_frame"]
    )
    return pass_players.groupBy(*passes.columns).agg(
        F.count_if(is_bypassed).alias("bypassed")
    )


def passing_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return each interval in which a team-mate was open for a pass from the ball carrier.

    A lane is open while no opponent is within two metres of the segment between the two players.
    ``clearance`` is the minimum opponent distance to the lane during the interval, or null if no
    opponent was detected.
    """
    store = Store(spark, folder)
    hot_frames = crowded_frames(filter_identified_people(store.detections))
    object_id = F.col("trackable_object")
    is_same_team = F.col("team_id") == F.col("on_ball.team_id")
    players = get_positions_with_carrier(store, hot_frames).withColumns(
        {
            "mate": F.when(
                is_same_team & (object_id != F.col("carrier")),
                F.struct(object_id, "x", "y"),
            ),
            "opponent": F.when(~is_same_team, F.struct("x", "y")),
        }
    )
    passer_cols = [*FRAME_KEY, "carrier", "on_ball"]
    start, end = ((F.col(name)["x"], F.col(name)["y"]) for name in ("on_ball", "mate"))

    def distance_to_lane(opponent: Column) -> Column:
        return segment_distance(start, end, (opponent["x"], opponent["y"]))

    def compute_clearance_with_arrays(regular_df: DataFrame) -> DataFrame:
        aggregates = (F.collect_list(name).alias(name) for name in ("mate", "opponent"))
        lanes = (
            regular_df.groupBy(*passer_cols)
            .agg(*aggregates)
            .withColumn("mate", F.explode("mate"))
        )
        clearance = F.array_min(F.transform("opponent", distance_to_lane))
        return lanes.withColumn("clearance", clearance).drop("opponent")

    def compute_clearance_with_join(skewed_df: DataFrame) -> DataFrame:
        skewed_df = stage(skewed_df, "crowded-frames")
        lanes = skewed_df.select(*passer_cols, "mate").filter(F.col("mate").isNotNull())
        opponents = skewed_df.select(*FRAME_KEY, "opponent").filter(
            F.col("opponent").isNotNull()
        )
        joined = join_lookup(
            lanes.repartition("mate"), opponents, FRAME_KEY, "left", spread_by="mate"
        )
        return joined.groupBy(*lanes.columns).agg(
            F.min(distance_to_lane(F.col("opponent"))).alias("clearance")
        )

    is_blocked = to_micrometres(F.col("clearance")) <= to_micrometres(
        F.lit(BLOCKING_METRES)
    )
    open_lanes = hot_frames.route(
        players, compute_clearance_with_arrays, compute_clearance_with_join
    ).filter(~is_blocked.eqNullSafe(True))
    keys = ["match_id", "carrier", "team_mate"]
    segments = find_run_segments(
        open_lanes.withColumn("team_mate", F.col("mate.trackable_object")),
        keys,
        F.count("*").alias("frames"),
        F.sum(length(end[0] - start[0], end[1] - start[1])).alias("length"),
        F.min("clearance").alias("clearance"),
    )
    return segments.groupBy(*keys, "first_frame").agg(
        F.max("last_frame").alias("last_frame"),
        (F.sum("length") / F.sum("frames")).alias("mean_length"),
        F.min("clearance").alias("clearance"),
    )


def final_third_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each frame in which a team moves the ball into its attacking third.

    ``lane`` is left, centre or right. ``manner`` is ``carry`` if a player had the ball as it
    crossed the line, otherwise ``pass``. Tracking jumps are excluded, as are re-entries where the
    ball has stayed near the line since it was last inside. A crossing during a detection gap of up
    to one second is recorded where the ball is next detected.
    """
    keys = [*PERIOD_KEY, "possession_group"]
    timeline = Timeline(keys, behind=MAX_GAP_FRAMES)
    prev_position = F.lag(F.struct("frame", "x", "y")).over(timeline.window())
    lagged = timeline.cut(
        get_normalized_ball_positions(Store(spark, folder))
    ).withColumn(
        "last",
        F.when(
            F.col("frame") - prev_position["frame"] <= MAX_GAP_FRAMES, prev_position
        ),
    )
    elapsed, dx, dy = (
        F.col(name) - F.col("last")[name] for name in ("frame", "x", "y")
    )
    x = F.col("x")
    prev_x = F.col("last.x")
    exit_x = THIRD_METRES - EXIT_METRES
    is_plausible_speed = (
        length(dx, dy) * METRES_PER_FRAME_TO_KMH <= MAX_BALL_KMH * elapsed
    )
    is_valid_crossing = (prev_x <= THIRD_METRES) & is_plausible_speed

    # Only the few frames where the ball enters or exits, or a possession starts, are needed.
    is_entry = (x > THIRD_METRES) & (prev_x <= THIRD_METRES)
    is_exit = (x <= exit_x) & (prev_x > exit_x)
    transitions = timeline.trim(lagged).filter(prev_x.isNull() | is_entry | is_exit)
    transitions = stage(
        transitions.withColumn("inside", x > THIRD_METRES), "third-moments"
    )
    transitions = Timeline(keys).with_previous(transitions, "inside")
    entries = transitions.filter("inside AND NOT previous_inside")

    y = F.col("y")
    lane = (
        F.when(y > LANE_METRES, "left")
        .when(y < -LANE_METRES, "right")
        .otherwise("centre")
    )
    entry_type = F.when(F.col("carrier").isNull(), "pass").otherwise("carry")
    return entries.filter(is_valid_crossing).select(
        *FRAME_KEY,
        "period",
        "possession_group",
        lane.alias("lane"),
        entry_type.alias("manner"),
        "carrier",
    )


def defensive_line_height(spark: SparkSession, folder: str) -> DataFrame:
    """Compute defensive line height and compactness per team, period and possession phase.

    ``line_x`` is the mean position of the deepest detected outfield player, in metres beyond the
    halfway line. ``block_length`` is the mean distance from that player to the most advanced one.
    """
    store = Store(spark, folder)
    keys = [*PERIOD_KEY, "team_id"]
    sums = [F.sum(name).alias(name) for name in ("frames", "back", "front")]
    totals = (
        attacking_positions(store, "role")
        .filter(~F.col("role").eqNullSafe(GOALKEEPER))
        .groupBy(*keys, "frame")
        .agg(
            F.count("*").alias("players"),
            F.min("x").alias("back"),
            F.max("x").alias("front"),
        )
        .filter(F.col("players") >= LINE_PLAYERS)
        .join(get_frame_states(store.timeframe).drop("period"), list(FRAME_KEY))
        .withColumn("frames", F.lit(1))
        .groupBy(*keys, "possession_group")
        .agg(*sums)
    )
    phase_totals = (
        with_possession_phase(totals, store.matches).groupBy(*keys, "phase").agg(*sums)
    )
    return phase_totals.select(
        *keys,
        "phase",
        "frames",
        (F.col("back") / F.col("frames")).alias("line_x"),
        ((F.col("front") - F.col("back")) / F.col("frames")).alias("block_length"),
    )


def ball_recovery_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how quickly each team regains possession after losing it in open play.

    ``recoveries`` counts the ``losses`` after which the team regained the ball before a stoppage.
    ``counter_presses`` took at most five seconds; ``mean_seconds`` averages over all recoveries.
    A stoppage is more than one second in which neither team is known to have possession.
    """
    timeline = Timeline(PERIOD_KEY, ahead=MAX_GAP_FRAMES)
    group = F.col("possession_group")
    states = get_frame_states(Store(spark, folder).timeframe)
    possession_frames = states.dropna(subset=["period", "possession_group"])
    next_state = F.lead(F.struct("frame", group)).over(timeline.window())
    with_next = timeline.cut(possession_frames).withColumn(
        "next",
        F.when(next_state["frame"] - F.col("frame") <= MAX_GAP_FRAMES, next_state),
    )
    # A possession ends in a stoppage or a turnover; ``taken`` is the frame of the turnover.
    possession_ends = timeline.trim(with_next).filter(
        ~group.eqNullSafe(F.col("next.possession_group"))
    )
    turnover_frame = F.col("next.frame").alias("taken")
    possession_ends = stage(
        possession_ends.select(*PERIOD_KEY, "frame", group, turnover_frame), "ends"
    )
    return (
        Timeline(PERIOD_KEY)
        .with_previous(possession_ends, "possession_group", "taken")
        .filter(F.col("previous_taken").isNotNull())
        .withColumn("chase", F.col("taken") - F.col("previous_taken"))
        .groupBy(
            "match_id", F.col("previous_possession_group").alias("possession_group")
        )
        .agg(
            F.count("*").alias("losses"),
            F.count("chase").alias("recoveries"),
            F.count_if(F.col("chase") <= COUNTER_PRESS_FRAMES).alias("counter_presses"),
            (F.avg("chase") / FPS).alias("mean_seconds"),
        )
    )
