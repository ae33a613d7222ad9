"""Positional analysis: team shape, marking, pressure, space control and pitch coverage.

Each frame's players are collected into a small array and reduced locally. Skewed (crowded) frames
are never collected whole: each job has a distributed fallback that gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchtrace.functions import point_lists
from pitchtrace.functions.geometry import cell, length, to_micrometres
from pitchtrace.operators.graphs import connected_components
from pitchtrace.operators.hot_keys import Transform
from pitchtrace.operators.joins import join_lookup
from pitchtrace.operators.medians import exact_medians
from pitchtrace.operators.pairs import (
    TILE_POINTS,
    collect_tiled_point_lists,
    collect_point_lists,
)
from pitchtrace.operators.ranking import top_n_per_key
from pitchtrace.sources.store import Store
from pitchtrace.tracking.frames import get_frame_periods, window_id
from pitchtrace.tracking.lineups import (
    get_positions_with_carrier,
    attacking_positions,
    get_object_teams,
    team_positions,
    join_roster,
)
from pitchtrace.tracking.positions import (
    crowded_frames,
    frame_positions,
    filter_identified_people,
    long_series,
    get_positions_with_period,
    standing_rows,
)
from pitchtrace.tracking.spacing import to_labelled_points
from pitchtrace.units import FRAME_KEY, OBJECT_KEY, PASSAGE_FRAME_KEY, WINDOW_KEY
from pitchtrace.workspace import stage

PRESSING_METRES = 5.0
GROUP_METRES = 5.0
HEATMAP_METRES = 5.0

# Grid points at which pitch control is sampled, five metres apart.
GRID_X = [-50.0 + 5 * step for step in range(21)]
GRID_Y = [-32.5 + 5 * step for step in range(14)]


def team_shape_by_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's centroid, length, width, stretch and occupied area per frame.

    ``stretch`` is the mean distance to the centroid, and ``hull_area`` is the convex hull's area.
    """
    keys = [*FRAME_KEY, "team_id"]
    coords = F.struct("x", "y")
    shape_aggs = [
        F.count("*").alias("player_count"),
        F.avg("x").alias("centroid_x"),
        F.avg("y").alias("centroid_y"),
        (F.max("x") - F.min("x")).alias("length"),
        (F.max("y") - F.min("y")).alias("width"),
    ]

    def centroid_distance(point: Column) -> Column:
        return length(
            point["x"] - F.col("centroid_x"), point["y"] - F.col("centroid_y")
        )

    def aggregate_by_frame(positions: DataFrame) -> DataFrame:
        teams = positions.groupBy(*keys).agg(
            *shape_aggs, F.collect_list(coords).alias("points")
        )
        total_distance = F.aggregate(
            "points", F.lit(0.0), lambda acc, point: acc + centroid_distance(point)
        )
        return teams.withColumn("stretch", total_distance / F.col("player_count"))

    def aggregate_by_tile(positions: DataFrame) -> DataFrame:
        """Aggregate skewed frames in tiles; the tiles' hull vertices determine the full hull."""
        teams = stage(positions.groupBy(*keys).agg(*shape_aggs), "crowded-teams")
        tile = F.pmod(
            F.xxhash64("trackable_object"), F.ceil(F.col("player_count") / TILE_POINTS)
        )
        return (
            join_lookup(positions, teams, keys, spread_by="trackable_object")
            .groupBy(*teams.columns, tile.alias("tile"))
            .agg(
                F.collect_list(coords).alias("points"),
                F.sum(centroid_distance(coords)).alias("radii"),
            )
            .withColumn("corners", point_lists.convex_hull_vertices(F.col("points")))
            .groupBy(*teams.columns)
            .agg(
                F.flatten(F.collect_list("corners")).alias("points"),
                (F.sum("radii") / F.col("player_count")).alias("stretch"),
            )
        )

    shapes = _dispatch_by_frame_size(
        Store(spark, folder), aggregate_by_frame, aggregate_by_tile
    )
    # Cap the hull area so that rounding cannot make it exceed the bounding box area.
    hull_area = F.least(
        point_lists.hull_area(F.col("points")), F.col("length") * F.col("width")
    )
    return shapes.withColumn("hull_area", hull_area).drop("points")


def marking_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each opponent was a player's nearest one, and at what mean distance."""

    def find_nearest_by_frame(positions: DataFrame) -> DataFrame:
        return _find_nearest_opponents(_collect_frame_points(positions))

    def find_nearest_by_tile(positions: DataFrame) -> DataFrame:
        candidates = _find_nearest_opponents(
            collect_tiled_point_lists(
                to_labelled_points(positions, "team_id"), FRAME_KEY
            )
        )
        order_by = [to_micrometres(F.col("distance")), "opponent"]
        return top_n_per_key(
            candidates, [*FRAME_KEY, "trackable_object"], order_by, 1
        ).drop("place")

    marking_stats = (
        _dispatch_by_frame_size(
            Store(spark, folder), find_nearest_by_frame, find_nearest_by_tile
        )
        .groupBy(*OBJECT_KEY, "opponent")
        .agg(F.count("*").alias("frames"), F.avg("distance").alias("mean_distance"))
    )
    total_frames = F.sum("frames").over(Window.partitionBy(*OBJECT_KEY))
    return marking_stats.withColumn("share", F.col("frames") / total_frames)


def pressure_on_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ball carrier's nearest opponent per frame, and count the opponents within 5 m."""
    store = Store(spark, folder)
    is_opponent = F.col("team_id") != F.col("on_ball.team_id")
    distance = length(F.col("x") - F.col("on_ball.x"), F.col("y") - F.col("on_ball.y"))
    rounded_distance = to_micrometres(F.col("distance"))
    sort_key = F.when(is_opponent, F.struct(rounded_distance, "trackable_object"))
    return (
        get_positions_with_carrier(
            store, crowded_frames(filter_identified_people(store.detections))
        )
        .withColumn("distance", F.when(is_opponent, distance))
        .groupBy(*FRAME_KEY, "carrier", F.col("on_ball.team_id").alias("team_id"))
        .agg(
            F.min_by("trackable_object", sort_key).alias("nearest_opponent"),
            F.min_by("distance", sort_key).alias("nearest_distance"),
            F.count_if(
                rounded_distance <= to_micrometres(F.lit(PRESSING_METRES))
            ).alias("pressers"),
        )
    )


def space_control(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's share of the pitch per two-minute window.

    Each grid point is assigned to the nearest player.
    """
    store = Store(spark, folder)
    control_counts = (
        _dispatch_by_frame_size(
            store,
            _space_control_from_lists,
            _space_control_for_skewed_frames,
            by_passage=True,
        )
        .groupBy("match_id", window_id(), "team_id")
        .agg(F.sum("spots").alias("spots"))
        .filter(F.col("spots") > 0)
    )
    # Each counted frame assigns every grid point once, so the total also gives the frame count.
    total_grid_points = F.sum("spots").over(Window.partitionBy(*WINDOW_KEY))
    return control_counts.select(
        *WINDOW_KEY,
        "team_id",
        (total_grid_points / (len(GRID_X) * len(GRID_Y)))
        .cast("bigint")
        .alias("frames"),
        "spots",
        (F.col("spots") / total_grid_points).alias("share"),
    )


def player_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Build each player's heatmap across all matches, with attack direction normalised to +x."""
    cell_counts = count_frames_per_cell(
        attacking_positions(Store(spark, folder)), HEATMAP_METRES
    )
    total_frames = F.sum("frames").over(Window.partitionBy("trackable_object"))
    return cell_counts.withColumn("share", F.col("frames") / total_frames)


def count_frames_per_cell(positions: DataFrame, cell_metres: float) -> DataFrame:
    """Count the ``frames`` that each object spent in each cell of a square grid."""
    cells = cell("x", cell_metres).alias("cell_x"), cell("y", cell_metres).alias(
        "cell_y"
    )
    return positions.groupBy("trackable_object", *cells).agg(
        F.count("*").alias("frames")
    )


def average_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's mean and median position per half, in the recorded coordinates.

    ``roaming`` is the root mean square distance from the mean position.
    """
    store = Store(spark, folder)
    keys = ["match_id", "period", "trackable_object"]
    moment_aggs = [
        F.count("*").alias("frames"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.sqrt(F.var_pop("x") + F.var_pop("y")).alias("roaming"),
    ]
    detections = filter_identified_people(store.detections)
    periods = get_frame_periods(store.timeframe)

    def aggregate_in_memory(series: DataFrame) -> DataFrame:
        medians = (F.median(axis).alias(f"median_{axis}") for axis in ("x", "y"))
        return (
            get_positions_with_period(series, periods, long=False)
            .groupBy(*keys)
            .agg(*moment_aggs, *medians)
        )

    def aggregate_with_histogram(series: DataFrame) -> DataFrame:
        positions = stage(
            get_positions_with_period(series, periods, long=True), "long-series"
        )
        medians = exact_medians(positions, keys, ["x", "y"], bin_width=1.0)
        return positions.groupBy(*keys).agg(*moment_aggs).join(medians, keys)

    return (
        long_series(detections)
        .route(detections, aggregate_in_memory, aggregate_with_histogram)
        .join(get_object_teams(store.players), list(OBJECT_KEY))
        .select(
            *keys,
            "team_id",
            "frames",
            "mean_x",
            "mean_y",
            "median_x",
            "median_y",
            "roaming",
        )
    )


def player_groups_by_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of two or more people per frame, linking those within 5 m."""
    detections = filter_identified_people(Store(spark, folder).detections)
    skewed_frames = crowded_frames(detections)

    def cluster_by_frame(points: DataFrame) -> DataFrame:
        return _find_local_components(collect_point_lists(points, FRAME_KEY))

    def cluster_by_tile(points: DataFrame) -> DataFrame:
        edges = _find_local_components(
            collect_tiled_point_lists(points, FRAME_KEY)
        ).toDF(*FRAME_KEY, "a", "b")
        components = connected_components(edges, FRAME_KEY)
        return components.withColumnsRenamed(
            {"node": "member", "component": "group_id"}
        )

    # Filtering out the member whose ID labels the group also drops the many singleton groups.
    members = F.array_prepend(F.sort_array(F.collect_list("member")), F.col("group_id"))
    return (
        skewed_frames.route(
            to_labelled_points(frame_positions(detections, skewed_frames)),
            cluster_by_frame,
            cluster_by_tile,
        )
        .filter(F.col("member") != F.col("group_id"))
        .groupBy(*FRAME_KEY, "group_id")
        .agg((F.count("*") + 1).alias("member_count"), members.alias("members"))
    )


def _dispatch_by_frame_size(
    store: Store,
    regular_fn: Transform,
    skewed_fn: Transform,
    *,
    by_passage: bool = False,
) -> DataFrame:
    """Apply ``skewed_fn`` to the ``team_positions`` of skewed frames, ``regular_fn`` to the rest.

    ``by_passage`` reduces shuffling, provided ``regular_fn`` groups by ``PASSAGE_FRAME_KEY``.
    """
    detections = filter_identified_people(store.detections)
    skewed_frames = crowded_frames(detections, by_passage=by_passage)
    if not by_passage:
        return skewed_frames.route(
            team_positions(store, skewed_frames), regular_fn, skewed_fn
        )
    return skewed_frames.route(
        detections,
        lambda df: regular_fn(team_positions(store, uncrowded=df)),
        lambda df: skewed_fn(
            join_roster(standing_rows(df), get_object_teams(store.players), store)
        ),
    )


def _collect_frame_points(
    positions: DataFrame, keys: Sequence[str] = FRAME_KEY
) -> DataFrame:
    point = F.struct(F.col("trackable_object").alias("label"), "team_id", "x", "y")
    return positions.groupBy(*keys).agg(F.collect_list(point).alias("points"))


def _filter_contested(point_arrays: DataFrame) -> DataFrame:
    """Keep the ``points`` arrays that contain more than one team, and sort each by object ID."""
    contested = point_arrays.filter(
        F.array_min("points.team_id") < F.array_max("points.team_id")
    )
    return contested.withColumn("points", F.sort_array("points"))


def _find_nearest_opponents(point_arrays: DataFrame) -> DataFrame:
    """Find each point's nearest ``opponent`` in the same array, and the ``distance`` to them."""
    player, opponent = (F.col("points")[F.col(index)] for index in ("own", "nearest"))
    # Arrays are never empty. A plain explode would add a non-empty filter that repeats the search.
    nearest_indices = F.posexplode_outer(point_lists.nearest_opponents(F.col("points")))
    return (
        _filter_contested(point_arrays)
        .select(*FRAME_KEY, "points", nearest_indices.alias("own", "nearest"))
        .select(
            *FRAME_KEY,
            player["label"].alias("trackable_object"),
            opponent["label"].alias("opponent"),
            length(player["x"] - opponent["x"], player["y"] - opponent["y"]).alias(
                "distance"
            ),
        )
    )


def _space_control_from_lists(positions: DataFrame) -> DataFrame:
    control_counts = point_lists.count_nearest_grid_points(
        F.col("points"), GRID_X, GRID_Y
    )
    return (
        _filter_contested(_collect_frame_points(positions, PASSAGE_FRAME_KEY))
        .select(
            *FRAME_KEY,
            F.col("points.team_id").alias("teams"),
            control_counts.alias("won"),
        )
        .select(
            *FRAME_KEY, F.inline(F.arrays_zip("teams", "won")).alias("team_id", "spots")
        )
    )


def _space_control_for_skewed_frames(positions: DataFrame) -> DataFrame:
    distance = to_micrometres(
        length(F.col("x") - F.col("spot_x"), F.col("y") - F.col("spot_y"))
    )
    return (
        positions.withColumn("spot_x", F.explode(F.lit(GRID_X)))
        .withColumn("spot_y", F.explode(F.lit(GRID_Y)))
        .groupBy(*FRAME_KEY, "spot_x", "spot_y")
        .agg(
            F.min_by("team_id", F.struct(distance, "trackable_object")).alias("winner"),
            (F.min("team_id") < F.max("team_id")).alias("contested"),
        )
        .filter("contested")
        .select(*FRAME_KEY, F.col("winner").alias("team_id"), F.lit(1).alias("spots"))
    )


def _find_local_components(point_arrays: DataFrame) -> DataFrame:
    """Label each ``member`` with the lowest ID in its connected component within the array."""
    component_ids = point_lists.label_connected_components(
        F.col("points"), GROUP_METRES
    )
    labelled = point_arrays.select(
        *FRAME_KEY, F.col("points.label").alias("own"), component_ids.alias("lowest")
    )
    return labelled.select(
        *FRAME_KEY, F.inline(F.arrays_zip("own", "lowest")).alias("member", "group_id")
    )
