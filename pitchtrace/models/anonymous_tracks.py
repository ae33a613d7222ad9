"""Identify players who were tracked but not recognised by the tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import length
from pitchtrace.models.off_camera import with_missing_players
from pitchtrace.operators.joins import join_lookup
from pitchtrace.operators.ranking import lowest, top_n_per_key
from pitchtrace.sources.store import Store
from pitchtrace.tracking.lineups import impute_lineups, get_lineup_objects
from pitchtrace.tracking.positions import filter_people, filter_identified
from pitchtrace.units import OBJECT_KEY, TRACK_KEY
from pitchtrace.workspace import stage, stage_all

# Short tracks are far more likely to match a player by chance. This penalty is divided by the
# track's frame count, so a very short track must lie close to a high-confidence estimate.
CHANCE_MISFIT = 2.0
# Minimum fraction of a track's frames in which the candidate player must be off camera and not
# matched to a better-fitting track.
MATCH_SHARE = 0.8
# A match must beat the baseline of an unknown person who could be anywhere within this radius.
STRANGER_METRES = 30.0


def identify_anonymous_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a player to each track with unidentified detections, where possible.

    ``evidence`` is ``same_track`` if the tracker identified a player elsewhere on the track, or
    ``position`` if the track matches an off-camera player's estimated positions, at an average
    distance of ``mean_distance``. Spectators, referees and ambiguous tracks keep a null
    ``trackable_object``.
    """
    store = Store(spark, folder)
    people = filter_people(store.detections)
    object_id = F.col("trackable_object")
    points = lowest(
        people.filter(object_id.isNull()), [*TRACK_KEY, "frame"], ["x", "y"]
    )
    id_counts = filter_identified(people).groupBy(*TRACK_KEY, object_id).count()
    points, id_counts = stage_all(anonymous_points=points, track_identities=id_counts)
    tracks = points.groupBy(*TRACK_KEY).agg(
        F.min("frame").alias("first_frame"),
        F.max("frame").alias("last_frame"),
        F.count("*").alias("frames"),
    )

    track_matches = top_n_per_key(
        id_counts, TRACK_KEY, [F.desc("count"), object_id], 1
    ).select(*TRACK_KEY, object_id, F.lit("same_track").alias("evidence"))
    unmatched_tracks = tracks.join(id_counts, list(TRACK_KEY), "anti")
    unmatched_points = stage(
        points.join(unmatched_tracks, list(TRACK_KEY)), "open-points"
    )
    position_matches = _match_missing_players(store, unmatched_points)
    lineup_objects = get_lineup_objects(impute_lineups(store))
    identities = (
        track_matches.unionByName(position_matches, allowMissingColumns=True)
        .join(lineup_objects, list(OBJECT_KEY))
        .select(
            *TRACK_KEY, object_id, "player_id", "team_id", "evidence", "mean_distance"
        )
    )
    return tracks.join(identities, list(TRACK_KEY), "left")


def with_identities(detections: DataFrame, identities: DataFrame) -> DataFrame:
    """Fill null object ids with the results of ``identify_anonymous_tracks`` for downstream jobs."""
    lookup = identities.select(
        *TRACK_KEY, F.col("trackable_object").alias("found")
    ).dropna()
    joined = join_lookup(detections, stage(lookup, "identities"), TRACK_KEY, "left")
    object_id = F.coalesce(
        "trackable_object", F.when(F.col("z").isNull(), F.col("found"))
    )
    return joined.withColumn("trackable_object", object_id).select(*detections.columns)


def _match_missing_players(store: Store, points: DataFrame) -> DataFrame:
    """Match each track to its best-fitting off-camera player, unless another track fits better."""
    distance = length(
        F.col("x") - F.col("estimate.x"), F.col("y") - F.col("estimate.y")
    )
    # The cost is the negative log-likelihood, up to constants, of a heavy-tailed error model.
    # A near match to a confident estimate scores better than an exact match to an uncertain one.
    error = F.col("estimate.likely_error")
    cost = F.log(error + distance * distance / error) + CHANCE_MISFIT / F.col("frames")
    candidates = (
        with_missing_players(store, points)
        .groupBy(*TRACK_KEY, "frames", "trackable_object")
        .agg(
            F.count("*").alias("missing_frames"),
            F.avg(cost).alias("misfit"),
            F.avg(distance).alias("mean_distance"),
        )
        .filter(F.exp("misfit") < STRANGER_METRES)
        .filter(F.col("missing_frames") >= MATCH_SHARE * F.col("frames"))
    )
    best_matches = lowest(
        candidates, TRACK_KEY, ["misfit", "trackable_object", "mean_distance", "frames"]
    )
    matched_frames = best_matches.join(
        points.select(*TRACK_KEY, "frame"), list(TRACK_KEY)
    )
    return (
        top_n_per_key(matched_frames, [*OBJECT_KEY, "frame"], ["misfit", "track_id"], 1)
        .groupBy(*best_matches.columns)
        .count()
        .filter(F.col("count") >= MATCH_SHARE * F.col("frames"))
        .withColumn("evidence", F.lit("position"))
    )
