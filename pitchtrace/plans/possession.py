"""Possession, passing network and ball movement metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import cell, length
from pitchtrace.operators.fixed_point import solve_least_fixed_point
from pitchtrace.operators.runs import find_run_segments
from pitchtrace.operators.timeline import Timeline
from pitchtrace.sources.store import Store
from pitchtrace.tracking.ball_play import carrier_changes, spells
from pitchtrace.tracking.frames import AWAY_GROUP, HOME_GROUP, get_frame_states
from pitchtrace.tracking.lineups import get_normalized_ball_positions, get_object_teams
from pitchtrace.tracking.positions import get_ball_positions
from pitchtrace.units import FPS, FRAME_KEY
from pitchtrace.workspace import stage

DAMPING = 0.85

FLIGHT_HEIGHT = 1.0
FLIGHT_MIN_FRAMES = 3

ZONE_METRES = 10
# The danger zone near the opponents' goal starts this many metres into their half.
DANGER_X = 30.0


def possession_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's possession frame count and the home team's share per match and period."""
    store = Store(spark, folder)
    home_frames, away_frames = (
        F.count_if(F.col("possession_group") == g) for g in (HOME_GROUP, AWAY_GROUP)
    )
    period_totals = (
        get_frame_states(store.timeframe)
        .dropna(subset="period")
        .groupBy("match_id", "period")
        .agg(
            home_frames.alias("home_frames"),
            away_frames.alias("away_frames"),
            (F.count("*") - home_frames - away_frames).alias("other_frames"),
            F.try_divide(home_frames, home_frames + away_frames).alias("home_share"),
        )
    )
    return period_totals.join(store.matches, "match_id", "left").select(
        "match_id",
        "period",
        "home_team_name",
        "away_team_name",
        *period_totals.columns[2:],
    )


def possession_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each match into continuous possession spells and flag those ending in a turnover."""
    return spells(Store(spark, folder).timeframe)


def pass_network(spark: SparkSession, folder: str) -> DataFrame:
    """Build an edge list of passes and turnovers between players from ball carrier changes."""
    is_same_team = F.col("from_team") == F.col("to_team")
    kind = (
        F.when(is_same_team, "pass")
        .when(~is_same_team, "turnover")
        .otherwise("unknown")
    )
    return _count_carrier_changes(Store(spark, folder)).select(
        "match_id",
        "from_object",
        "to_object",
        kind.alias("kind"),
        "transfers",
        "mean_seconds",
    )


def pass_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's PageRank in their team's passing network across all matches."""
    passes = (
        _count_carrier_changes(Store(spark, folder))
        .filter(F.col("from_team") == F.col("to_team"))
        .groupBy(
            F.col("from_team").alias("system"),
            F.col("from_object").alias("source"),
            F.col("to_object").alias("node"),
        )
        .agg(F.sum("transfers").alias("passes"))
    )
    passes = stage(passes, "passes")
    passes_made = passes.groupBy("system", "source").agg(
        F.sum("passes").alias("passes_made")
    )
    passes_received = passes.groupBy("system", "node").agg(
        F.sum("passes").alias("passes_received")
    )
    players = passes_made.withColumnRenamed("source", "node").join(
        passes_received, ["system", "node"], "full"
    )
    players = stage(players.fillna(0, ["passes_made", "passes_received"]), "passers")

    # Teleportation and dangling nodes contribute equally to all players, so they only scale the
    # solution. Any constant works because the scores are normalized to sum to 1.
    edges = passes.join(passes_made, ["system", "source"]).withColumn(
        "weight", DAMPING * F.col("passes") / F.col("passes_made")
    )
    raw_scores = solve_least_fixed_point(
        players.withColumn("constant", F.lit(1.0)), edges
    )
    return players.join(raw_scores, ["system", "node"]).select(
        F.col("system").alias("team_id"),
        F.col("node").alias("trackable_object"),
        "passes_made",
        "passes_received",
        (F.col("value") / F.sum("value").over(Window.partitionBy("system"))).alias(
            "score"
        ),
    )


def ball_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ball flights in each match, with their peak height and ground distance."""
    airborne = get_ball_positions(Store(spark, folder).detections).filter(
        F.col("z") > FLIGHT_HEIGHT
    )
    position = F.struct("frame", "x", "y")
    flight_points = airborne.withColumns(
        {
            "take_off": position,
            "landing": position,
            "peak": F.struct(-F.col("z"), "frame", "z"),
        }
    )
    agg_exprs = [
        F.min("take_off").alias("take_off"),
        F.max("landing").alias("landing"),
        F.min("peak").alias("peak"),
    ]
    dx, dy, elapsed_frames = (
        F.col("landing")[c] - F.col("take_off")[c] for c in ("x", "y", "frame")
    )
    return (
        find_run_segments(flight_points, ["match_id"], *agg_exprs)
        .groupBy("match_id", "first_frame")
        .agg(*agg_exprs)
        .filter(elapsed_frames + 1 >= FLIGHT_MIN_FRAMES)
        .select(
            "match_id",
            "first_frame",
            F.col("landing.frame").alias("last_frame"),
            F.col("peak.frame").alias("peak_frame"),
            F.col("peak.z").alias("peak_height"),
            length(dx, dy).alias("ground_distance"),
        )
    )


def zone_progress_value(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate, per zone, the probability of reaching the danger zone before losing possession.

    One-second ball transitions across all matches are modelled as a Markov chain over zones.
    """
    timeline = Timeline(["match_id"], ahead=FPS)
    zone_columns = [
        cell(axis, ZONE_METRES).alias(f"zone_{axis}") for axis in ("x", "y")
    ]
    ball_states = (
        get_normalized_ball_positions(Store(spark, folder))
        .select(*FRAME_KEY, "possession_group", "x", *zone_columns)
        .withColumn("node", F.concat_ws(":", "zone_x", "zone_y"))
        .withColumn("state", F.struct("possession_group", "x", "node"))
    )
    transitions = timeline.trim(
        timeline.cut(ball_states).withColumn("later", timeline.value_at("state", FPS))
    )
    retains_possession = F.col("later.possession_group") == F.col("possession_group")
    reaches_danger_zone = retains_possession & (F.col("later.x") >= DANGER_X)
    next_node = F.when(retains_possession & ~reaches_danger_zone, F.col("later.node"))
    transition_counts = (
        transitions.filter(F.col("later").isNotNull())
        .groupBy("node", "zone_x", "zone_y", next_node.alias("source"))
        .agg(
            F.count("*").alias("moves"),
            F.count_if(reaches_danger_zone).alias("arrivals"),
        )
        .withColumn("system", F.lit("pitch"))
    )
    transition_counts = stage(transition_counts, "zone-moves")

    zones = transition_counts.groupBy("system", "node", "zone_x", "zone_y").agg(
        F.sum("moves").alias("transitions"),
        (F.sum("arrivals") / F.sum("moves")).alias("constant"),
    )
    edges = (
        transition_counts.dropna(subset="source")
        .join(zones, ["system", "node"])
        .select(
            "system",
            "node",
            "source",
            (F.col("moves") / F.col("transitions")).alias("weight"),
        )
    )
    zone_values = zones.join(solve_least_fixed_point(zones, edges), ["system", "node"])
    return zone_values.select("zone_x", "zone_y", "transitions", "value")


def _count_carrier_changes(store: Store) -> DataFrame:
    """Count ball carrier changes per match and (from, to) player pair, and join both teams."""
    transfer_frames = F.col("to_frame") - F.col("from_frame")
    transfers = (
        carrier_changes(store.timeframe)
        .groupBy("match_id", "from_object", "to_object")
        .agg(
            F.count("*").alias("transfers"),
            (F.avg(transfer_frames) / FPS).alias("mean_seconds"),
        )
    )
    for prefix in ("from", "to"):
        teams = get_object_teams(store.players).toDF(
            "match_id", f"{prefix}_object", f"{prefix}_team"
        )
        transfers = transfers.join(teams, ["match_id", f"{prefix}_object"], "left")
    return transfers
