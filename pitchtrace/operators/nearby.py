"""Exact nearest-neighbour search within a frame range and a radius.

Points are joined on grid cells, so only nearby points are compared. In a hot frame even one cell
can hold many points, so the search there starts with a fine grid and expands the radius only for
unmatched query points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace.functions.geometry import cell, length, to_micrometres
from pitchtrace.operators.hot_keys import HotKeys
from pitchtrace.operators.ranking import lowest
from pitchtrace.workspace import stage, stage_all

# Fractions of the full radius tried in turn by the expanding search.
_RADIUS_FRACTIONS = (1 / 64, 1 / 16, 1 / 4, 1)

_QUERY_KEY = ["match_id", "seeker"]


def find_nearest_within(
    queries: DataFrame,
    targets: DataFrame,
    frame_offsets: tuple[int, int],
    radius: float,
    hot_frames: HotKeys,
) -> DataFrame:
    """Find the nearest ``target`` within ``radius`` metres of each ``seeker`` in ``queries``.

    Both inputs have ``match_id``, ``frame``, ``x`` and ``y`` besides their id. ``frame_offsets`` is
    the inclusive range of frames to search, relative to the query's frame. ``hot_frames`` are the
    frames with many targets. Ties are broken by the lowest target id.
    """

    def search_expanding_radius(hot_targets: DataFrame) -> DataFrame:
        search_frames = F.sequence(
            *(F.col("frame") + offset for offset in frame_offsets)
        )
        _, unmatched = hot_frames.split(
            queries.withColumn("frame", F.explode(search_frames))
        )
        unmatched, hot_targets = stage_all(seekers=unmatched, targets=hot_targets)
        results = []
        for fraction in _RADIUS_FRACTIONS:
            candidates = _find_candidates(
                unmatched, hot_targets, (0, 0), radius * fraction
            )
            results.append(stage(_select_nearest(candidates), "nearest"))
            unmatched = unmatched.join(results[-1], _QUERY_KEY, "anti")
        return reduce(DataFrame.unionByName, results)

    all_candidates = hot_frames.route(
        targets,
        lambda df: _find_candidates(queries, df, frame_offsets, radius),
        search_expanding_radius,
    )
    return _select_nearest(all_candidates).drop("gap")


def _find_candidates(
    queries: DataFrame,
    targets: DataFrame,
    frame_offsets: tuple[int, int],
    radius: float,
) -> DataFrame:
    margin = radius + 1e-6
    bounds = {"frame": frame_offsets, "x": (-margin, margin), "y": (-margin, margin)}
    targets = targets.select("match_id", "target", F.struct(*bounds).alias("there"))
    for axis, (low, high) in bounds.items():
        cell_size = (high - low) or 1
        cells = F.sequence(
            cell(F.col(axis) + low, cell_size), cell(F.col(axis) + high, cell_size)
        )
        queries = queries.withColumn(f"cell_{axis}", F.explode(cells))
        targets = targets.withColumn(
            f"cell_{axis}", cell(F.col("there")[axis], cell_size)
        )

    frame_delta, dx, dy = (F.col("there")[axis] - F.col(axis) for axis in bounds)
    return (
        queries.join(targets, ["match_id", *(f"cell_{axis}" for axis in bounds)])
        .filter(frame_delta.between(*frame_offsets))
        .select(*_QUERY_KEY, to_micrometres(length(dx, dy)).alias("gap"), "target")
        .filter(F.col("gap") <= to_micrometres(F.lit(radius)))
    )


def _select_nearest(candidates: DataFrame) -> DataFrame:
    return lowest(candidates, _QUERY_KEY, ["gap", "target"])
