"""Spatial relationships between tax map features: adjacency and overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geopanel.functions.columns import double_literal, named_exprs
from geopanel.operators import overlap
from geopanel.operators.keyed import skew_join
from geopanel.operators.proximity import SHAPE_PAIR_KEY, compute_shape_distances
from geopanel.plans.blocks import BLOCK, HAS_BLOCK_KEY
from geopanel.session import (
    fan_out,
    materialize,
    repartition_for_parsing,
    run_concurrently,
)
from geopanel.sources.geojson import parse_shapes

NEIGHBOUR_KEYS = ["neighbour_boro", "neighbour_block"]
STREET_WIDTH = 100.0
MIN_OVERLAP_AREA = 1.0
OWNERS_PER_BAND = 100

# Boundaries this close may coincide up to floating-point error, so their overlap is computed.
_TOUCH_TOLERANCE = 0.01
_BOUNDS = [(end, axis) for end in ("min", "max") for axis in "xy"]


def neighbours(
    tax_map: DataFrame,
    max_distance: float = STREET_WIDTH,
    owners_per_band: int = OWNERS_PER_BAND,
) -> DataFrame:
    """Return the ordered pairs of blocks at most ``max_distance`` apart, with ``gap_ft``."""
    geometries = _DistinctGeometries(
        tax_map.filter(HAS_BLOCK_KEY), BLOCK, owners_per_band
    )
    return (
        geometries.with_owners(geometries.pairs_within(max_distance))
        .filter("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (one, other)", "gap")
        .select("one.*", "other.*", "gap")
        .toDF(*BLOCK, *NEIGHBOUR_KEYS, "gap")
        .groupBy(*BLOCK, *NEIGHBOUR_KEYS)
        .agg(*named_exprs(gap_ft="min(gap)"))
    )


def find_overlaps(
    tax_map: DataFrame,
    min_area: float = MIN_OVERLAP_AREA,
    owners_per_band: int = OWNERS_PER_BAND,
) -> DataFrame:
    """Return feature pairs that overlap by at least ``min_area``, with their intersection area."""
    geometries = _DistinctGeometries(tax_map, ["ord", *BLOCK], owners_per_band)
    pairs = geometries.pairs_within(_TOUCH_TOLERANCE)
    vertices = "flatten(flatten(polygons))"
    bounds = (
        f"array_{end}({vertices}.{axis}) AS {end}_{axis}" for end, axis in _BOUNDS
    )
    bbox = named_exprs(box=f"struct({', '.join(bounds)})")
    boundaries = geometries.shapes.select("shape_id", overlap.flatten_edges(), *bbox)
    for key, side in zip(SHAPE_PAIR_KEY, ("one", "other")):
        pairs = skew_join(pairs, boundaries.toDF(key, side, f"{side}_box"), [key])
    # The bounding box overlap is an upper bound, which prunes most pairs that only touch.
    width, height = (
        f"(least(one_box.max_{axis}, other_box.max_{axis})"
        f" - greatest(one_box.min_{axis}, other_box.min_{axis}) + 1e-6D)"
        for axis in "xy"
    )
    pairs = pairs.filter(f"{width} * {height} >= {double_literal(min_area)}")
    overlap_areas = pairs.select(
        *SHAPE_PAIR_KEY, overlap.intersection_area("one", "other").alias("overlap_sqft")
    )
    return geometries.with_owners(
        overlap_areas.filter(f"overlap_sqft >= {double_literal(min_area)}")
    ).selectExpr(
        "least(a.ord, b.ord) AS ord_a",
        "greatest(a.ord, b.ord) AS ord_b",
        "coalesce(a.boro = b.boro AND a.block = b.block, false) AS same_block",
        "overlap_sqft",
    )


class _DistinctGeometries:
    """Deduplicated geometry strings, mapped to their owners (the blocks or features using them).

    Geometries are compared once per distinct string, and only the results are expanded to owner
    pairs. Owners are hashed into buckets (bands), with one row per pair of bands, to bound the
    share of owner pairs that any one task processes.
    """

    def __init__(
        self, features: DataFrame, owner: list[str], owners_per_band: int
    ) -> None:
        with_geometry = features.filter("geometry IS NOT NULL")
        distinct_geometries = with_geometry.groupBy("geometry").agg(
            *named_exprs(shape_id="min(ord)")
        )
        dedup_keys = named_exprs(
            digest="unhex(sha2(geometry, 256))", owner=f"struct({', '.join(owner)})"
        )
        geometry_owners = with_geometry.groupBy(*dedup_keys).agg(
            *named_exprs(first="min(ord)")
        )
        owner_counts = geometry_owners.groupBy("digest").agg(
            *named_exprs(shape_id="min(first)", owners="count(*)")
        )
        banded_owners = skew_join(geometry_owners, owner_counts, ["digest"]).selectExpr(
            "*", f"ceil(owners / {int(owners_per_band)}) AS bands"
        )
        self.shapes, self._owners = run_concurrently(
            features.sparkSession,
            lambda: materialize(
                parse_shapes(repartition_for_parsing(distinct_geometries)).filter(
                    "polygons IS NOT NULL"
                )
            ),
            lambda: materialize(banded_owners.drop("digest")),
        )
        self._first_owners = self._owners.filter("first = shape_id")

    def pairs_within(self, max_distance: float) -> DataFrame:
        """Return `compute_shape_distances` plus a self-pair for each shape with several owners."""
        shared_shapes = self._first_owners.filter("owners > 1").join(
            self.shapes, "shape_id", "left_semi"
        )
        self_pairs = shared_shapes.selectExpr("shape_id", "shape_id", "0D")
        return compute_shape_distances(self.shapes, max_distance).union(self_pairs)

    def with_owners(self, pairs: DataFrame) -> DataFrame:
        """Expand shape pairs into unordered owner pairs, as struct columns ``a`` and ``b``."""
        band_counts = self._first_owners.select("shape_id", "bands")
        for key, side in zip(SHAPE_PAIR_KEY, "ab"):
            pairs = skew_join(pairs, band_counts.toDF(key, "bands"), [key]).selectExpr(
                *pairs.columns, f"explode(sequence(0, bands - 1)) AS band_{side}"
            )
        pairs = fan_out(pairs)
        owners = self._owners.selectExpr(
            "shape_id", "pmod(xxhash64(owner), bands)", "owner"
        )
        for key, side in zip(SHAPE_PAIR_KEY, "ab"):
            pairs = pairs.join(
                owners.toDF(key, f"band_{side}", side), [key, f"band_{side}"]
            )
        return pairs.filter("shape_id != other_shape_id OR a < b")
