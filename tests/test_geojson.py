"""Test GeoJSON round trips and the basemap jobs that write GeoJSON."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from geopanel.jobs.basemap import Basemap, read_intersections
from geopanel.queries import streets
from geopanel.sources import geojson
from geopanel.sources.store import Store
from geopanel.sources.tables import RawTables
from tests import cities
from tests.support import assert_same_rows, create_df, to_sorted_tuples

NODE_SCHEMA = "nodeid bigint, streets array<string>, x double, y double"


@pytest.mark.parametrize("count", [0, 25])
def test_points_round_trip_through_feature_collections(spark, store, count):
    street_names = ['"É"\n', None, "A", "A"]
    nodes = [
        (n, street_names, *((0.1 * n, 1e-7) if n else (None, None)))
        for n in range(count)
    ]
    nodes_df = create_df(spark, nodes, NODE_SCHEMA).repartition(2)
    features_df = geojson.to_features(
        nodes_df, geojson.POINT_GEOMETRY, ["nodeid", "streets"]
    )
    store.commit(
        replace={"map": geojson.to_feature_collections(features_df, 4)},
        file_format="json_files",
    )

    documents = [
        json.loads(path.read_text())
        for path in Path(*store.folders("map")).glob("*.json")
    ]
    assert {document["type"] for document in documents} == {"FeatureCollection"}
    assert max(len(document["features"]) for document in documents) <= 4
    assert (
        to_sorted_tuples(
            read_intersections(spark, store.folders("map")).select(*nodes_df.columns)
        )
        == nodes
    )


def test_shapes_round_trip_through_line_delimited_geojson(spark, store):
    ring = cities.make_box(0.1, -2, 1e15, 4)
    rows = [
        (1, cities.make_polygon([[*vertex, 9] for vertex in ring], ring[::-1])),
        (2, None),
    ]
    shapes_df = geojson.parse_shapes(create_df(spark, rows, "id int, geometry string"))
    features_df = geojson.to_features(shapes_df, geojson.SHAPE_GEOMETRY, ["id"])
    store.commit(replace={"map": features_df}, file_format="json_lines")

    lines_df = geojson.read_feature_lines(spark, store.folders("map"))
    parsed_features = [json.loads(text) for (text,) in to_sorted_tuples(lines_df)]
    geometry_by_id = {
        feature["properties"]["id"]: feature["geometry"] for feature in parsed_features
    }
    assert geometry_by_id == {
        1: {"type": "MultiPolygon", "coordinates": [[ring, ring[::-1]]]},
        2: None,
    }
    reloaded_df = geojson.parse_shapes(
        geojson.parse_features(lines_df, "id int").drop("feature")
    )
    assert to_sorted_tuples(reloaded_df) == to_sorted_tuples(shapes_df)


def test_strict_read_fails_on_unsupported_crs(spark, tmp_path):
    (tmp_path / "nodes.json").write_text(
        cities.make_district_collection(crs="urn:ogc:def:crs:EPSG::4326")
    )
    with pytest.raises(PySparkException, match="other_crs"):
        read_intersections(spark, str(tmp_path)).collect()


def test_invalid_district_files_are_quarantined(spark, folder_of, tmp_path):
    Basemap(RawTables(spark, folder_of("awkward")), str(tmp_path)).district_outlines()
    quarantine_df = Store(spark, tmp_path / "districts").read("quarantine")
    assert to_sorted_tuples(quarantine_df.select("file_id", "reason")) == [
        (2, "other_crs"),
        (4, "bad_json"),
        (5, "not_a_collection"),
        (6, "bad_json"),
        (7, "bad_json"),
        (8, "no_body"),
    ]


def test_exported_intersections_match_reference_sql(spark, folder_of, sql_on):
    exported = streets.intersection_geojson_export(
        spark, folder_of("awkward")
    ).toArrow()
    reference_sql = (
        "SELECT * REPLACE (x + 0 * y AS x, y + 0 * x AS y) FROM street_intersections"
    )
    expected = sql_on("awkward").query(reference_sql, "street_intersections")
    assert_same_rows(exported.drop_columns(["feature", "file_name"]), expected)
    for row in exported.to_pylist():
        feature = json.loads(row["feature"])
        assert len(feature["properties"]["streets"]) == row["name_count"]
        assert (feature["geometry"] is None) == (row["x"] is None)


def test_saved_lookup_is_reused_until_refreshed(spark, tmp_path):
    def count_pairs(refresh=False):
        tables = RawTables(spark, str(tmp_path / "data"))
        return Basemap(tables, str(tmp_path / "work"), refresh).pair_lookup().count()

    city = cities.tiny_city()
    cities.write_city(tmp_path / "data", **city)
    assert count_pairs() == 4 * 2
    city["node_stnames"].append(("1", "A ST"))
    cities.write_city(tmp_path / "data", **city)
    assert count_pairs() == 4 * 2
    assert count_pairs(refresh=True) == 3 * 2 + 6
