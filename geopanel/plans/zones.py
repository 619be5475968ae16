"""Generic operations on zone layers such as tax blocks, districts and precincts.

A layer has a row per feature, with a GeoJSON ``geometry``. Features with equal, non-null keys form
one zone, and the ``order_by`` columns must sort the features without ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, min_by, struct, when

from geopanel.operators.shape_index import ShapeIndex
from geopanel.session import repartition_for_parsing
from geopanel.sources.geojson import parse_shapes

_FEATURE_COLUMNS = ["shape_id", "features"]


def get_zones(
    layer: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str] = ("ord",),
) -> DataFrame:
    """Return one row per zone, with the first non-null value of each column in ``value_cols``."""
    first_values = [
        min_by(c, when(isnotnull(c), _build_sort_key(order_by))).alias(c)
        for c in value_cols
    ]
    valid_features = _drop_null_keys(layer, keys)
    return (
        valid_features.groupBy(*keys).agg(*first_values)
        if value_cols
        else valid_features.select(*keys).distinct()
    )


def distinct_shapes(
    layer: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("ord",)
) -> DataFrame:
    """Return each zone's ``polygons``, with duplicate ``features`` counted and parsed only once."""
    deduplicated = (
        _drop_null_keys(layer, [*keys, "geometry"])
        .groupBy(*keys, "geometry")
        .agg(
            F.min(_build_sort_key(order_by)).alias("shape_id"),
            count("*").alias("features"),
        )
    )
    return parse_shapes(repartition_for_parsing(deduplicated)).filter(
        "polygons IS NOT NULL"
    )


def feature_index(
    layer: DataFrame,
    keys: Sequence[str],
    radius: float,
    order_by: Sequence[str] = ("ord",),
) -> ShapeIndex:
    """Build a spatial index in which a point matches each feature of a zone separately.

    Each match represents ``points * features`` pairs.
    """
    return ShapeIndex(
        distinct_shapes(layer, keys, order_by), [*keys, *_FEATURE_COLUMNS], radius
    )


def get_zone_keys(index: ShapeIndex) -> list[str]:
    """Return the zone keys of a `feature_index`."""
    return index.keys[: -len(_FEATURE_COLUMNS)]


def _drop_null_keys(layer: DataFrame, keys: Sequence[str]) -> DataFrame:
    return layer.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def _build_sort_key(order_by: Sequence[str]) -> Column:
    return struct(*order_by) if len(order_by) > 1 else col(order_by[0])
