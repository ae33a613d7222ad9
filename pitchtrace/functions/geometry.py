"""Column expressions for 2D pitch geometry, in metres."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Point = tuple[Column, Column]

EDGE_TOLERANCE = 1e-6


def length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean length of a displacement vector."""
    return F.sqrt(dx * dx + dy * dy)


def to_micrometres(metres: Column) -> Column:
    """Convert a distance to whole micrometres so floating-point error does not break ties."""
    return F.rint(metres * 1e6)


def cell(coordinate: str | Column, cell_size: float) -> Column:
    """Return the index of the grid cell that contains a coordinate."""
    column = F.col(coordinate) if isinstance(coordinate, str) else coordinate
    return F.floor(column / cell_size)


def polygon_area(vertices: Sequence[Point]) -> Column:
    """Return the absolute value of a polygon's signed area (shoelace formula)."""
    return F.abs(sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in _edges(vertices))) / 2


def polygon_contains(vertices: Sequence[Point], point: Point) -> Column:
    """Check whether a point is inside a polygon (even-odd rule) or on its boundary."""
    edges = _edges(vertices)
    is_inside = reduce(
        operator.ne, (_crosses_ray(start, end, point) for start, end in edges)
    )
    min_edge_distance = F.least(
        *(segment_distance(start, end, point) for start, end in edges)
    )
    return is_inside | (min_edge_distance <= EDGE_TOLERANCE)


def segment_distance(start: Point, end: Point, point: Point) -> Column:
    """Return the distance from a point to a line segment, which may have zero length."""
    (x0, y0), (x1, y1), (x, y) = start, end, point
    dx, dy = x1 - x0, y1 - y0
    projection = F.try_divide((x - x0) * dx + (y - y0) * dy, dx * dx + dy * dy)
    # A zero-length segment gives a null projection. greatest() skips it, so the start point is used.
    projection = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.hypot(x - x0 - projection * dx, y - y0 - projection * dy)


def _edges(vertices: Sequence[Point]) -> list[tuple[Point, Point]]:
    return list(zip(vertices, [*vertices[1:], vertices[0]]))


def _crosses_ray(start: Point, end: Point, point: Point) -> Column:
    """Check whether an edge intersects the ray cast from the point in the +x direction."""
    (x0, y0), (x1, y1), (x, y) = start, end, point
    return ((y0 > y) != (y1 > y)) & (
        x < x0 + F.try_divide((y - y0) * (x1 - x0), y1 - y0)
    )
