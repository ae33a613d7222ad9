"""Team membership and attack direction for tracked objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.operators.hot_keys import HotKeys
from pitchtrace.operators.joins import join_lookup, is_broadcastable, sifted
from pitchtrace.sources.store import Store
from pitchtrace.tracking.frames import (
    AWAY_GROUP,
    HOME_GROUP,
    get_frame_carriers,
    get_frame_periods,
    get_frame_states,
)
from pitchtrace.tracking.positions import (
    NO_HOT_FRAMES,
    get_ball_positions,
    crowded_frames,
    repartition_by_passage,
    frame_positions,
    filter_identified_people,
    passage,
)
from pitchtrace.units import FRAME_KEY, OBJECT_KEY, PASSAGE_FRAME_KEY, PASSAGE_KEY
from pitchtrace.workspace import stage

GOALKEEPER = "Goalkeeper"
KICK_OFF_CLOCK = "00:00:00"


def get_lineup_objects(players: DataFrame) -> DataFrame:
    """Deduplicate line-ups to one row per match and object, taking the minimum of each field."""
    role = F.nullif(F.col("player_role_name"), F.lit("Substitute"))
    return (
        players.filter(F.col("trackable_object").isNotNull())
        .groupBy(*OBJECT_KEY)
        .agg(
            F.min("team_id").alias("team_id"),
            F.min("id").alias("player_id"),
            F.min("last_name").alias("last_name"),
            F.min(role).alias("role"),
            F.min("start_time").alias("start_time"),
            F.min("end_time").alias("end_time"),
        )
    )


def get_object_teams(players: DataFrame) -> DataFrame:
    """Return the ``team_id`` of each line-up object that has one."""
    with_team = players.dropna(subset=["trackable_object", "team_id"])
    return with_team.groupBy(*OBJECT_KEY).agg(F.min("team_id").alias("team_id"))


def impute_lineups(store: Store) -> DataFrame:
    """Impute missing object IDs and teams in the line-ups from the same player's other entries.

    A player is assigned to whichever of the match's two teams lists them more often, with ties
    going to the team with fewer starters. An object ID is only imputed if no other player has it in
    that match.
    """
    players = store.players
    player_key = ["match_id", "id"]
    modal_objects = players.groupBy("id").agg(
        F.mode("trackable_object", deterministic=True).alias("usual")
    )
    object_owners = players.groupBy(
        "match_id", F.col("trackable_object").alias("usual")
    ).agg(F.min("id").alias("holder"))
    imputed_objects = (
        players.filter(F.col("trackable_object").isNull())
        .select(*player_key)
        .distinct()
        .join(modal_objects, "id")
        .join(object_owners, ["match_id", "usual"], "left")
        .filter(F.coalesce("holder", "id") == F.col("id"))
    )

    candidate_team = F.explode(
        F.array_compact(F.array("home_team_id", "away_team_id"))
    ).alias("team_id")
    lineup_counts = players.groupBy("id", "team_id").agg(F.count("*").alias("listings"))
    starter_counts = players.groupBy("match_id", "team_id").agg(
        F.count_if(F.col("start_time") == KICK_OFF_CLOCK).alias("starters")
    )
    sort_key = F.struct(-F.col("listings"), "starters", "team_id")
    imputed_teams = (
        players.groupBy(*player_key)
        .agg(F.count("team_id").alias("teams"))
        .filter("teams = 0")
        .join(store.matches.select("match_id", candidate_team), "match_id")
        .join(lineup_counts, ["id", "team_id"], "left")
        .join(starter_counts, ["match_id", "team_id"], "left")
        .fillna(0, ["listings", "starters"])
        .groupBy(*player_key)
        .agg(F.min_by("team_id", sort_key).alias("likely_team"))
    )
    filled_cols = {
        "trackable_object": F.coalesce("trackable_object", "usual"),
        "team_id": F.coalesce("team_id", "likely_team"),
    }
    joined = players.join(imputed_objects, player_key, "left").join(
        imputed_teams, player_key, "left"
    )
    return joined.withColumns(filled_cols).select(*players.columns)


def build_rosters(store: Store, lineups: DataFrame | None = None) -> DataFrame:
    """Return ``get_lineup_objects`` with each team's ``side`` and ``directions``, where known.

    The side is 1 for home and -1 for away. For the directions see ``attack_direction``. If given,
    ``lineups`` overrides the store's line-ups.
    """
    team = F.col("team_id")
    side = F.when(team == F.col("home_team_id"), 1).when(
        team == F.col("away_team_id"), -1
    )
    lineup_objects = get_lineup_objects(store.players if lineups is None else lineups)
    return lineup_objects.join(store.matches, "match_id", "left").select(
        *lineup_objects.columns, side.alias("side"), _attack_directions_by_half(side)
    )


def join_roster(rows: DataFrame, roster: DataFrame, store: Store) -> DataFrame:
    """Inner-join ``rows`` by object to ``roster``, which must derive from the store's line-ups."""
    return join_lookup(rows, roster, OBJECT_KEY, no_larger_than=store.players)


def team_positions(
    store: Store,
    hot_frames: HotKeys | None = None,
    roster: DataFrame | None = None,
    *,
    uncrowded: DataFrame | None = None,
) -> DataFrame:
    """Return the players' ``frame_positions``, with ``team_id`` or the columns of ``roster``.

    ``uncrowded`` is the output of ``filter_identified_people`` without the hot frames. If given,
    only its rows are used, and they are partitioned with ``repartition_by_passage``.
    """
    roster = get_object_teams(store.players) if roster is None else roster
    if uncrowded is not None:
        repartitioned = _join_roster_and_repartition(uncrowded, roster, store)
        return frame_positions(repartitioned, NO_HOT_FRAMES, PASSAGE_FRAME_KEY)
    people = filter_identified_people(store.detections)
    return frame_positions(
        join_roster(people, roster, store), hot_frames or crowded_frames(people)
    )


def get_positions_with_carrier(store: Store, hot_frames: HotKeys) -> DataFrame:
    """Return ``team_positions`` for the frames in which the ``carrier`` is detected.

    ``on_ball`` holds the carrier's team and position.
    """
    positions = team_positions(store, hot_frames).join(
        get_frame_carriers(store.timeframe), list(FRAME_KEY)
    )
    is_carrier = F.col("trackable_object") == F.col("carrier")
    on_ball = F.max(F.when(is_carrier, F.struct("team_id", "x", "y")))
    with_carrier = hot_frames.with_aggregates(
        positions, FRAME_KEY, "trackable_object", on_ball=on_ball
    )
    return with_carrier.filter(F.col("on_ball").isNotNull())


def attack_direction() -> Column:
    """Look up a row's ``period`` in ``directions``: 1 if attacking towards +x, -1 towards -x."""
    period = F.col("period")
    return F.when(period.isin(1, 2), F.get("directions", period - 1))


def group_side(group: Column) -> Column:
    """Return 1 for the home possession group, -1 for the away group, and null otherwise."""
    return F.when(group == HOME_GROUP, 1).when(group == AWAY_GROUP, -1)


def normalize_attack_direction(rows: DataFrame, direction: Column) -> DataFrame:
    """Rotate coordinates 180 degrees where ``direction`` is -1, and drop rows where it is null."""
    with_direction = rows.filter(direction.isNotNull())
    return with_direction.withColumns(
        {"x": F.col("x") * direction, "y": F.col("y") * direction}
    )


def attacking_positions(
    store: Store, *columns: str, at: DataFrame | None = None
) -> DataFrame:
    """Return player positions normalized to attack towards +x, dropping those with no direction.

    The result includes ``period``, ``team_id`` and any extra ``columns`` from ``build_rosters``. If
    ``at`` selects specific frames, detections are pre-filtered to them before the first shuffle.
    """
    roster = build_rosters(store).select(*OBJECT_KEY, "team_id", "directions", *columns)
    if at is None:
        positions = team_positions(store, roster=roster)
    else:
        candidates = stage(
            sifted(filter_identified_people(store.detections), at.select(*FRAME_KEY)),
            "sifted",
        )
        selected = frame_positions(candidates).join(at, list(FRAME_KEY), "semi")
        positions = selected.join(roster, list(OBJECT_KEY))
    with_period = positions.join(get_frame_periods(store.timeframe), list(FRAME_KEY))
    return normalize_attack_direction(with_period, attack_direction()).drop(
        "directions"
    )


def get_normalized_ball_positions(store: Store) -> DataFrame:
    """Return ball positions joined to ``get_frame_states`` for frames where a side has the ball.

    Coordinates are normalized so that the side in possession attacks towards +x.
    """
    home_directions = store.matches.select(
        "match_id", _attack_directions_by_half(F.lit(1))
    )
    ball_states = get_ball_positions(store.detections).join(
        get_frame_states(store.timeframe), list(FRAME_KEY)
    )
    direction = group_side(F.col("possession_group")) * attack_direction()
    return normalize_attack_direction(
        join_lookup(ball_states, home_directions, ["match_id"]), direction
    ).drop("directions")


def with_possession_phase(totals: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``phase`` (in, out or unknown) to totals by ``team_id`` and ``possession_group``."""
    side = group_side(F.col("possession_group"))
    possession_team = F.when(side == 1, F.col("home_team_id")).when(
        side == -1, F.col("away_team_id")
    )
    phase = (
        F.when(possession_team.isNull(), "unknown")
        .when(possession_team == F.col("team_id"), "in")
        .otherwise("out")
    )
    return totals.join(matches, "match_id", "left").select(
        *totals.columns, phase.alias("phase")
    )


def _join_roster_and_repartition(
    detections: DataFrame, roster: DataFrame, store: Store
) -> DataFrame:
    """Apply ``join_roster`` and ``repartition_by_passage``, shuffling detections once at any size.

    A roster that is too large to broadcast is joined to one row per passage and object. Each
    passage is then joined to a lookup map, ``sheet``, of only the objects detected in it.
    """
    if is_broadcastable(store.players):
        return repartition_by_passage(join_roster(detections, roster, store))
    passage_objects = detections.select(
        *OBJECT_KEY, passage().alias("frame")
    ).distinct()
    entry = F.struct("trackable_object", F.struct(*roster.drop(*OBJECT_KEY).columns))
    passage_rosters = (
        repartition_by_passage(join_roster(passage_objects, roster, store))
        .groupBy(*PASSAGE_KEY)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("sheet"))
    )
    return (
        repartition_by_passage(detections)
        .join(passage_rosters.hint("shuffle_hash"), list(PASSAGE_KEY))
        .withColumn("listed", F.try_element_at("sheet", "trackable_object"))
        .filter(F.col("listed").isNotNull())
        .select(*detections.columns, "passage", "listed.*")
    )


def _attack_directions_by_half(side: Column) -> Column:
    """Return an array with the direction along x (1 or -1) that ``side`` attacks in each half."""
    signs = F.transform(
        F.slice("home_team_side", 1, 2),
        lambda direction: F.when(direction == "left_to_right", side).when(
            direction == "right_to_left", -side
        ),
    )
    return signs.alias("directions")
