"""Approximate the area of a union of equal-radius discs by rasterizing them into bitmasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geopanel.functions.columns import double_literal, named_exprs
from geopanel.operators import grid
from geopanel.session import fan_out

# Worst-case error is about 1%: a row of discs aligned with a scanline may lose one line in 96.
PIXELS_PER_RADIUS = 48

_SCANLINES_PER_TILE = 256


def disc_union_area(
    centres: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Compute each group's ``area`` within ``radius`` of any (``x``, ``y``), counting overlaps once.

    Each disc is replicated to the few tiles it touches and rasterized to one 64-bit mask per scanline.
    Masks are merged with ``bit_or``, which avoids joining discs pairwise or shuffling pixels.
    """
    pixel_size = radius / PIXELS_PER_RADIUS
    r = PIXELS_PER_RADIUS
    tile_keys = [*keys, "word", "band"]
    tiled = (
        centres.selectExpr(
            *keys,
            f"x / {double_literal(pixel_size)} AS u",
            f"y / {double_literal(pixel_size)} AS v",
        )
        .selectExpr("*", f"{grid.cells_between(f'u - {r}', f'u + {r}', '64')} AS word")
        .selectExpr(
            "*",
            f"{grid.cells_between(f'v - {r}', f'v + {r}', str(_SCANLINES_PER_TILE))} AS band",
        )
        .selectExpr(
            *tile_keys,
            "u - word * 64D AS u",
            f"v - band * {double_literal(_SCANLINES_PER_TILE)} AS v",
        )
    )
    top = f"least(floor(v + {r}), {_SCANLINES_PER_TILE - 1})"
    bottom = f"greatest(ceil(v - {r}), 0)"
    half_chord = f"sqrt(greatest({r * r} - (line - v) * (line - v), 0D))"
    chord_bounds = named_exprs(
        first=f"greatest(ceil(u - {half_chord}), 0)",
        last=f"least(floor(u + {half_chord}), 63)",
    )
    mask = "shiftleft(-1L, int(first)) & shiftrightunsigned(-1L, int(63 - last))"
    return (
        fan_out(tiled.filter(f"{bottom} <= {top}"), *tile_keys)
        .selectExpr("*", f"explode(sequence({bottom}, {top})) AS line")
        .select("*", *chord_bounds)
        .filter("first <= last")
        .groupBy(*tile_keys, "line")
        .agg(*named_exprs(mask=f"bit_or({mask})"))
        .groupBy(*keys)
        .agg(
            *named_exprs(area=f"sum(bit_count(mask)) * {double_literal(pixel_size**2)}")
        )
    )
