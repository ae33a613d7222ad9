"""Geometry UDFs for the points in a single frame, vectorized over Arrow batches.

Each function takes a column of short ``struct<x, y, ...>`` arrays. Grouping is done in Spark, and
callers must bound the array sizes. Pairwise computations stay inside the UDF, so point pairs are
never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Batch equal-length lists up to about 1 MB of distances, so each batch fits in the CPU cache.
_MAX_BATCH_CELLS = 1 << 17

_PAIR_SUMMARY_SCHEMA = (
    StructType()
    .add("pairs", "long")
    .add("total_distance", "double")
    .add("longest", "double")
)


@F.arrow_udf(_PAIR_SUMMARY_SCHEMA)
def pair_summary(lists: pa.Array) -> pa.Array:
    """Compute ``struct<pairs, total_distance, longest>`` over point pairs whose ``label`` differs.

    Tiled points have two extra fields: ``copies`` is the number of rows the point represents, and
    two points are paired only if their ``side`` values sum to zero.
    """
    label, x, y = _fields_to_numpy(lists, "label", "x", "y")
    is_tiled = lists.type.value_type.get_field_index("side") >= 0
    copies, side = (
        _fields_to_numpy(lists, "copies", "side") if is_tiled else (None, None)
    )
    pair_counts = np.zeros(len(lists), np.int64)
    total_distance = np.zeros(len(lists))
    max_distance = np.zeros(len(lists))
    for row_idx, point_idx in _batch_by_length(
        lists, lambda size: size * size // 2 + 1
    ):
        a, b = (
            point_idx[:, indices] for indices in np.triu_indices(point_idx.shape[1], 1)
        )
        weight = label[a] != label[b]
        if is_tiled:
            weight = copies[a] * copies[b] * (weight & (side[a] == -side[b]))
        distance = _length(x[a] - x[b], y[a] - y[b])
        pair_counts[row_idx] = weight.sum(axis=1)
        total_distance[row_idx] = (weight * distance).sum(axis=1)
        max_distance[row_idx] = distance.max(axis=1, where=weight > 0, initial=0.0)
    return pa.StructArray.from_arrays(
        [pair_counts, total_distance, max_distance], _PAIR_SUMMARY_SCHEMA.names
    )


def nearest_opponents(points: Column) -> Column:
    """Return the index of each point's nearest neighbour with a different ``team_id``.

    Ties go to the lowest index. Every list must contain at least two teams.
    """

    def find_nearest(lists: pa.Array) -> pa.Array:
        team, x, y = _fields_to_numpy(lists, "team_id", "x", "y")
        nearest = np.zeros(len(x), np.int32)
        for _, point_idx in _batch_by_length(lists, lambda size: size * size):
            a = point_idx[:, :, None]
            b = point_idx[:, None, :]
            distance = _to_micrometres(_length(x[a] - x[b], y[a] - y[b]))
            nearest[point_idx] = np.where(team[a] != team[b], distance, np.inf).argmin(
                axis=2
            )
        return _lists_like(lists, nearest)

    return F.arrow_udf(find_nearest, "array<int>")(points)


def count_nearest_grid_points(
    points: Column, grid_x: Sequence[float], grid_y: Sequence[float]
) -> Column:
    """Count the grid points in each point's Voronoi cell. Ties go to the lowest index."""
    grid_columns = np.asarray(grid_x)[:, None]
    grid_rows = np.asarray(grid_y)[:, None]

    def count_nearest(lists: pa.Array) -> pa.Array:
        x, y = _fields_to_numpy(lists, "x", "y")
        counts = np.zeros(len(x), np.int64)
        for _, point_idx in _batch_by_length(
            lists, lambda size: size * len(grid_columns) * len(grid_rows)
        ):
            dx_sq = np.square(x[point_idx][:, None, :] - grid_columns)
            dy_sq = np.square(y[point_idx][:, None, :] - grid_rows)
            distance = _to_micrometres(
                np.sqrt(dx_sq[:, :, None, :] + dy_sq[:, None, :, :])
            )
            nearest = distance.argmin(axis=3).reshape(len(point_idx), -1)
            nearest += np.arange(0, point_idx.size, point_idx.shape[1])[:, None]
            counts[point_idx.ravel()] = np.bincount(
                nearest.ravel(), minlength=point_idx.size
            )
        return _lists_like(lists, counts)

    return F.arrow_udf(count_nearest, "array<bigint>")(points)


def label_connected_components(points: Column, max_distance: float) -> Column:
    """Return the minimum ``label`` in each point's component, linking points within ``max_distance``."""

    def propagate_labels(lists: pa.Array) -> pa.Array:
        label, x, y = _fields_to_numpy(lists, "label", "x", "y")
        min_label = label.copy()
        for _, point_idx in _batch_by_length(lists, lambda size: size * size):
            a = point_idx[:, :, None]
            b = point_idx[:, None, :]
            adjacency = _to_micrometres(
                _length(x[a] - x[b], y[a] - y[b])
            ) <= _to_micrometres(max_distance)
            while True:
                propagated = np.where(adjacency, min_label[b], min_label[a]).min(axis=2)
                if np.array_equal(propagated, min_label[point_idx]):
                    break
                min_label[point_idx] = propagated
        return _lists_like(lists, min_label)

    return F.arrow_udf(propagate_labels, "array<bigint>")(points)


def hull_area(points: Column) -> Column:
    """Return the area of the convex hull of an array of ``struct<x, y>``."""

    def compute_area(lists: pa.Array) -> pa.Array:
        x, y = _fields_to_numpy(lists, "x", "y")
        parent_idx = _parent_indices(lists)
        area = np.zeros(len(lists))
        # Subtract the area under the lower hull from the area under the upper hull.
        for height in (y, -y):
            hull = _upper_hulls(parent_idx, x, height)
            a, b = hull[:-1], hull[1:]
            trapezoid_areas = (
                (x[b] - x[a])
                * (height[a] + height[b])
                / 2
                * (parent_idx[a] == parent_idx[b])
            )
            area += np.bincount(parent_idx[a], trapezoid_areas, len(lists))
        return pa.array(np.maximum(area, 0.0))

    return F.arrow_udf(compute_area, "double")(F.sort_array(points))


def convex_hull_vertices(points: Column) -> Column:
    """Return the vertices of the convex hull of an array of ``struct<x, y>``."""

    def find_vertices(lists: pa.Array) -> pa.Array:
        (x, y), parent_idx = _fields_to_numpy(lists, "x", "y"), _parent_indices(lists)
        vertex_idx = np.union1d(
            _upper_hulls(parent_idx, x, y), _upper_hulls(parent_idx, x, -y)
        )
        offsets = np.searchsorted(parent_idx[vertex_idx], np.arange(len(lists) + 1))
        return pa.ListArray.from_arrays(offsets, lists.flatten().take(vertex_idx))

    return F.arrow_udf(find_vertices, "array<struct<x:double,y:double>>")(
        F.sort_array(points)
    )


def _upper_hulls(parent_idx: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the upper hull indices of each sorted list of points.

    Repeatedly drops points that lie on or below the line between their neighbours.
    """
    is_distinct = np.ones(len(x), bool)
    is_distinct[1:] = (np.diff(parent_idx) != 0) | (np.diff(x) != 0) | (np.diff(y) != 0)
    hull = np.flatnonzero(is_distinct)
    while True:
        a, b, c = hull[:-2], hull[1:-1], hull[2:]
        cross_product = (x[b] - x[a]) * (y[c] - y[a]) - (y[b] - y[a]) * (x[c] - x[a])
        non_convex = np.flatnonzero(
            (cross_product >= 0) & (parent_idx[a] == parent_idx[c])
        )
        if not len(non_convex):
            return hull
        hull = np.delete(hull, non_convex + 1)


def _batch_by_length(
    lists: pa.Array, cells_per_list: Callable[[int], int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length lists as row indices and a matrix of point indices."""
    sizes = lists.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]).tolist():
        matching_rows = np.flatnonzero(sizes == size)
        batch_size = max(1, _MAX_BATCH_CELLS // cells_per_list(size))
        for batch_start in range(0, len(matching_rows), batch_size):
            row_idx = matching_rows[batch_start : batch_start + batch_size]
            yield row_idx, starts[row_idx, None] + np.arange(size)


def _parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the row index of each point's parent list."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths())


def _fields_to_numpy(lists: pa.Array, *names: str) -> list[np.ndarray]:
    points = lists.flatten()
    return [points.field(name).to_numpy() for name in names]


def _lists_like(lists: pa.Array, values: np.ndarray) -> pa.Array:
    offsets = lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(offsets - offsets[0], values)


def _length(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    return np.sqrt(dx * dx + dy * dy)


def _to_micrometres(metres: np.ndarray | float) -> np.ndarray:
    return np.rint(metres * 1e6)
