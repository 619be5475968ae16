"""Planar geometry written as SQL expressions to benefit from Spark's code generation.

Distances are kept squared and division is avoided where possible. With integer coordinates, this
gives exact distances for points that lie on an edge or exactly at the search radius.
"""

from __future__ import annotations

from typing import NamedTuple


class Point(NamedTuple):
    """A point whose coordinates are SQL expressions, usually column names."""

    x: str
    y: str


class Segment(NamedTuple):
    """A line segment between two points, which may coincide."""

    start: Point
    end: Point


ROW_POINT = Point("x", "y")
EDGE = Segment(Point("x1", "y1"), Point("x2", "y2"))


def squared_distance(a: Point, b: Point) -> str:
    """Return the squared distance between two points."""
    return _dot(a, b, b)


def orientation(line: Segment, point: Point) -> str:
    """Return twice the triangle's signed area, positive if the point is left of the line."""
    a, b = line
    return f"(({b.x} - {a.x}) * ({point.y} - {a.y}) - ({b.y} - {a.y}) * ({point.x} - {a.x}))"


def squared_distance_to_segment(point: Point, line: Segment) -> str:
    """Return the minimum squared distance from a point to a segment."""
    dot_product = _dot(line.start, line.end, point)
    length_sq = squared_distance(*line)
    return f"""CASE WHEN {dot_product} <= 0 THEN {squared_distance(line.start, point)}
                    WHEN {dot_product} >= {length_sq} THEN {squared_distance(line.end, point)}
                    ELSE try_divide({orientation(line, point)} * {orientation(line, point)}, {length_sq}) END"""


def lies_past_end(point: Point, line: Segment) -> str:
    """Test whether a point's projection onto the line falls strictly beyond the segment's end."""
    return f"({_dot(line.start, line.end, point)} > {squared_distance(*line)})"


def squared_distance_to_box(point: Point) -> str:
    """Return the squared distance to the bounding box ``min_x``, ``min_y``, ``max_x``, ``max_y``."""
    dx = f"greatest(min_x - {point.x}, 0D, {point.x} - max_x)"
    dy = f"greatest(min_y - {point.y}, 0D, {point.y} - max_y)"
    return f"({dx} * {dx} + {dy} * {dy})"


def ray_crosses(point: Point, line: Segment) -> str:
    """Test whether a segment crosses a ray cast from the point in the positive x direction."""
    a, b = line
    straddles = f"({a.y} > {point.y}) != ({b.y} > {point.y})"
    return f"({straddles} AND ({orientation(line, point)} > 0) = ({b.y} > {a.y}))"


def segments_cross(first: Segment, second: Segment) -> str:
    """Test whether two segments intersect at a single point that is not an endpoint of either."""

    def separates_endpoints(line: Segment, segment: Segment) -> str:
        return f"signum({orientation(line, segment.start)}) * signum({orientation(line, segment.end)}) < 0"

    return f"({separates_endpoints(first, second)} AND {separates_endpoints(second, first)})"


def squared_distance_between_segments(first: Segment, second: Segment) -> str:
    """Return the minimum squared distance between two segments."""
    endpoint_distances = [
        squared_distance_to_segment(endpoint, second) for endpoint in first
    ]
    endpoint_distances += [
        squared_distance_to_segment(endpoint, first) for endpoint in second
    ]
    return f"if({segments_cross(first, second)}, 0D, least({', '.join(endpoint_distances)}))"


def ring_edges(ring: str) -> str:
    """Return the edges of a closed ring as an array of structs with the fields of `EDGE`."""
    coords = (f"{ring}[i].x", f"{ring}[i].y", "corner.x", "corner.y")
    fields = (
        f"{assume_not_null(coord)} AS {name}"
        for coord, name in zip(coords, EDGE.start + EDGE.end)
    )
    return f"transform(slice({ring}, 2, size({ring})), (corner, i) -> struct({', '.join(fields)}))"


def assume_not_null(coordinate: str) -> str:
    """Mark a coordinate as non-nullable for Spark. The caller must ensure it is never null.

    Null checks would otherwise dominate the generated code for these formulas, and the JVM
    delays or skips JIT compilation of large methods.
    """
    return f"coalesce({coordinate}, 0D)"


def _dot(origin: Point, a: Point, b: Point) -> str:
    return (
        f"(({a.x} - {origin.x}) * ({b.x} - {origin.x})"
        f" + ({a.y} - {origin.y}) * ({b.y} - {origin.y}))"
    )
