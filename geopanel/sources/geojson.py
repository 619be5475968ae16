"""Read and write GeoJSON with Spark's JSON functions.

A shape is stored in the ``polygons`` column: an array of polygons, each an array of closed rings,
each an array of ``struct<x, y>``. Coordinates are planar and are never reprojected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_json, get_json_object, when

from geopanel.functions.columns import evaluate_once, named_exprs
from geopanel.functions.parsing import finite_or_null, parse_json_strict

SRID = 2263
FEATURES_PER_FILE = 50_000

_RINGS_TYPE = "array<array<array<double>>>"
_IS_VALID_SHAPE = """
    size(_nested) > 0 AND forall(_nested, rings -> size(rings) > 0 AND forall(rings, ring ->
        size(ring) >= 4
        AND forall(ring, at -> abs(get(at, 0)) < double('infinity')
                           AND abs(get(at, 1)) < double('infinity'))
        AND slice(get(ring, 0), 1, 2) = slice(get(ring, size(ring) - 1), 1, 2)))"""
_POINT_STRUCTS_EXPR = """
    transform(_nested, rings -> transform(rings, ring ->
        transform(ring, at -> named_struct('x', at[0], 'y', at[1]))))"""

POINT_GEOMETRY = """
    if(x IS NULL OR y IS NULL, NULL, named_struct('type', 'Point', 'coordinates', array(x, y)))"""
SHAPE_GEOMETRY = """
    if(polygons IS NULL, NULL, named_struct('type', 'MultiPolygon', 'coordinates',
        transform(polygons, rings -> transform(rings, ring ->
            transform(ring, at -> array(at.x, at.y))))))"""


def parse_shapes(df: DataFrame) -> DataFrame:
    """Replace the GeoJSON string in ``geometry`` with a parsed ``polygons`` column.

    The result is null unless the geometry is a Polygon or MultiPolygon with no empty parts, and
    every ring is closed and has at least four positions, all finite. Z coordinates are dropped.
    """
    geometry_type = get_json_object("geometry", "$.type")
    polygon = parse_json_strict("geometry", f"struct<coordinates: {_RINGS_TYPE}>")[
        "coordinates"
    ]
    multipolygon = parse_json_strict(
        "geometry", f"struct<coordinates: array<{_RINGS_TYPE}>>"
    )["coordinates"]
    coords = when(geometry_type == "Polygon", array(polygon)).when(
        geometry_type == "MultiPolygon", multipolygon
    )
    return (
        df.withColumn("_nested", evaluate_once(coords))
        .withColumn(
            "polygons",
            evaluate_once(expr(f"if({_IS_VALID_SHAPE}, {_POINT_STRUCTS_EXPR}, NULL)")),
        )
        .drop("geometry", "_nested")
    )


def measure_shapes(shapes_df: DataFrame) -> DataFrame:
    """Replace ``polygons`` with ``has_shape``, part counts and bounding box columns."""
    other_cols = [name for name in shapes_df.columns if name != "polygons"]
    return shapes_df.withColumn(
        "_positions", expr("flatten(flatten(polygons))")
    ).select(
        *other_cols,
        *named_exprs(
            has_shape="polygons IS NOT NULL",
            polygon_count="array_size(polygons)",
            ring_count="array_size(flatten(polygons))",
            position_count="array_size(_positions)",
            min_x="array_min(_positions.x)",
            min_y="array_min(_positions.y)",
            max_x="array_max(_positions.x)",
            max_y="array_max(_positions.y)",
        ),
    )


def read_whole_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each file as one row of ``file_name`` and ``body``. Use `map_files` for large files."""
    files_df = spark.read.text(paths, wholetext=True)
    return files_df.selectExpr("_metadata.file_name AS file_name", "value AS body")


def read_feature_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read newline-delimited GeoJSON into a ``feature`` column. These files are splittable."""
    return spark.read.text(paths).filter("trim(value) != ''").toDF("feature")


def validate_collections(
    files_df: DataFrame, srid: int = SRID, strict: bool = False
) -> DataFrame:
    """Validate each ``body`` and add its ``features`` as JSON strings, or a rejection ``reason``.

    A file that declares no CRS is assumed to use the expected one. In strict mode, a rejected
    file fails the job.
    """
    schema = "struct<type: string, crs: string, features: array<string>>"
    reason_expr = f"""
        CASE WHEN body IS NULL THEN 'no_body'
             WHEN _file IS NULL THEN 'bad_json'
             WHEN NOT _file.type <=> 'FeatureCollection' THEN 'not_a_collection'
             WHEN NOT endswith(get_json_object(_file.crs, '$.properties.name'), ':{int(srid)}')
                 THEN 'other_crs' END"""
    rejected_expr = (
        "raise_error(concat('unusable GeoJSON file: ', reason))" if strict else "NULL"
    )
    return (
        files_df.withColumn("_file", evaluate_once(parse_json_strict("body", schema)))
        .withColumn("reason", expr(reason_expr))
        .withColumn(
            "features", expr(f"if(reason IS NULL, _file.features, {rejected_expr})")
        )
        .drop("_file")
    )


def explode_features(validated_df: DataFrame) -> DataFrame:
    """Explode valid files into one row per ``feature``, with a 1-based ``feature_no``."""
    other_cols = [
        name
        for name in validated_df.columns
        if name not in ("body", "reason", "features")
    ]
    exploded_df = validated_df.selectExpr(
        *other_cols, "posexplode(features) AS (_place, feature)"
    )
    return exploded_df.selectExpr(*other_cols, "_place + 1 AS feature_no", "feature")


def parse_features(features_df: DataFrame, properties_schema: str) -> DataFrame:
    """Parse each ``feature``, adding the ``properties_schema`` fields and ``geometry`` as columns.

    The geometry remains a JSON string, ready for `parse_shapes`.
    """
    parsed = from_json(
        "feature", f"properties struct<{properties_schema}>, geometry string"
    )
    return features_df.withColumn("_feature", evaluate_once(parsed)).select(
        *features_df.columns, "_feature.properties.*", "_feature.geometry"
    )


def parse_point_features(features_df: DataFrame, properties_schema: str) -> DataFrame:
    """Parse features like `parse_features`, extracting Point coordinates as ``x`` and ``y``.

    Each coordinate is null unless it is a finite number.
    """
    geometry_schema = "struct<type: string, coordinates: array<variant>>"
    coords = expr("""transform(
        if(geometry.type = 'Point', geometry.coordinates, NULL),
        ordinate -> try_cast(to_json(ordinate) AS double))""")
    return (
        parse_features(features_df, properties_schema)
        .withColumn("geometry", parse_json_strict("geometry", geometry_schema))
        .withColumn("geometry", evaluate_once(coords))
        .withColumns(
            {
                "x": finite_or_null("get(geometry, 0)"),
                "y": finite_or_null("get(geometry, 1)"),
            }
        )
        .drop("geometry")
    )


def to_features(
    df: DataFrame, geometry_expr: str, property_cols: Sequence[str]
) -> DataFrame:
    """Convert rows to a schema that serializes as GeoJSON Features.

    ``geometry_expr`` is `POINT_GEOMETRY` or `SHAPE_GEOMETRY`.
    """
    properties_expr = f"struct({', '.join(property_cols)})"
    return df.select(
        *named_exprs(
            type="'Feature'", geometry=geometry_expr, properties=properties_expr
        )
    )


def to_feature_collections(
    features_df: DataFrame, max_per_file: int = FEATURES_PER_FILE, srid: int = SRID
) -> DataFrame:
    """Group `to_features` rows into FeatureCollection rows of at most ``max_per_file`` features.

    Rows are numbered within each partition, which avoids a count and a global sort. Empty input
    produces one empty collection.
    """
    # Sort first so that a retried task assigns the same ID to each feature.
    numbered_df = features_df.sortWithinPartitions("properties", "geometry").selectExpr(
        f"monotonically_increasing_id() DIV {int(max_per_file)} AS _file",
        "struct(*) AS _feature",
    )
    first_file_df = features_df.sparkSession.range(0, 1, 1, 1).toDF("_file")
    crs = f"named_struct('name', 'urn:ogc:def:crs:EPSG::{int(srid)}')"
    collection_exprs = named_exprs(
        type="'FeatureCollection'",
        crs=f"named_struct('type', 'name', 'properties', {crs})",
        features="collect_list(_feature)",
    )
    grouped = numbered_df.unionByName(first_file_df, allowMissingColumns=True).groupBy(
        "_file"
    )
    return grouped.agg(*collection_exprs).drop("_file")
