"""Slow but exact planar geometry using rational arithmetic, plus random test shapes."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import pairwise

from tests.support import create_df

POLYGONS_TYPE = "array<array<array<struct<x: double, y: double>>>>"


def edges(polygons):
    return [edge for rings in polygons for ring in rings for edge in pairwise(ring)]


def is_inside(point, polygons) -> bool:
    x, y = point
    return any(
        sum(
            (ay > y) != (by > y) and x < ax + Fraction((bx - ax) * (y - ay)) / (by - ay)
            for (ax, ay), (bx, by) in edges([rings])
        )
        % 2
        for rings in polygons
    )


def squared_distance_to_edge(point, edge) -> Fraction:
    (x, y), ((ax, ay), (bx, by)) = point, edge
    dx, dy = bx - ax, by - ay
    t = min(max(Fraction((x - ax) * dx + (y - ay) * dy, dx * dx + dy * dy or 1), 0), 1)
    return (x - ax - t * dx) ** 2 + (y - ay - t * dy) ** 2


def squared_distance_to_shape(point, polygons) -> Fraction:
    if is_inside(point, polygons):
        return Fraction(0)
    return min(squared_distance_to_edge(point, edge) for edge in edges(polygons))


def edges_intersect(edge_a, edge_b) -> bool:
    ((ax, ay), (bx, by)), ((cx, cy), (dx, dy)) = edge_a, edge_b
    determinant = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
    return determinant != 0 and all(
        0 <= Fraction((cx - ax) * v - (cy - ay) * u, determinant) <= 1
        for u, v in ((dx - cx, dy - cy), (bx - ax, by - ay))
    )


def squared_distance_between_shapes(shape_a, shape_b) -> Fraction:
    if any(edges_intersect(a, b) for a in edges(shape_a) for b in edges(shape_b)):
        return Fraction(0)
    ordered_pairs = ((shape_a, shape_b), (shape_b, shape_a))
    return min(
        squared_distance_to_shape(vertex, b)
        for a, b in ordered_pairs
        for vertex, _ in edges(a)
    )


def random_shape(rng: random.Random, extent: int, size: int) -> list:
    """Generate 1-2 polygons of 1-2 rings, which may overlap, self-intersect and repeat vertices."""
    x = rng.randint(-extent, extent)
    y = rng.randint(-extent, extent)

    def make_ring():
        vertices = [
            (x + rng.randint(-size, size), y + rng.randint(-size, size))
            for _ in range(rng.randint(3, 6))
        ]
        return [*vertices, *vertices[-1:] * rng.randint(0, 1), vertices[0]]

    return [
        [make_ring() for _ in range(rng.randint(1, 2))]
        for _ in range(rng.randint(1, 2))
    ]


def create_shape_df(spark, shapes):
    return create_df(
        spark, enumerate(shapes), f"shape_id bigint, polygons {POLYGONS_TYPE}"
    )
