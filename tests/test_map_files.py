"""Test reading map files of varying size and layout against Python's built-in JSON parser."""

import json
from collections import defaultdict
from itertools import permutations

import pytest

from geopanel.plans import geocoding
from geopanel.plans.city import City
from geopanel.queries import maps, panels, streets
from geopanel.sources import json_cutter
from geopanel.sources.map_files import load_files_from_path, load_files_from_table
from geopanel.sources.store import Store
from geopanel.sources.tables import SCHEMAS, RawTables
from tests import cities
from tests.support import assert_same_rows, create_df, settings, to_sorted_tuples

FEATURES = [
    cities.feature(None, n=n, note='\\"],{é\\' * (n % 4), more=[[n], {}])
    for n in range(9000)
]
VALID_GEOJSON = cities.make_feature_file(FEATURES[:3])
# Synthetic file bodies, deliberately corrupted for the tests.
MALFORMED_GEOJSON = [
    VALID_GEOJSON[:-1],
    VALID_GEOJSON[:-9],
    VALID_GEOJSON + "{",
    VALID_GEOJSON + VALID_GEOJSON,
    VALID_GEOJSON[:-2] + ",]}",
    VALID_GEOJSON[:-2] + "}}",
]
MALFORMED_GEOJSON += [
    VALID_GEOJSON.replace("null", "nul", 1),
    VALID_GEOJSON.replace('}, {"type', '} {"type'),
    " ",
]
MALFORMED_GEOJSON += [VALID_GEOJSON[:-1] + ', "bbox": [1, x]}']


def parse_features(features_df):
    return [
        (file_id, json.loads(text))
        for file_id, _, text in to_sorted_tuples(features_df)
    ]


def test_json_splitting_is_independent_of_chunk_size(monkeypatch):
    monkeypatch.setattr(json_cutter, "_BYTES_AT_ONCE", 1)
    document = {
        "a": [],
        "b": {"c": [1, 2]},
        "features": [*FEATURES[:9], None, "]"],
        "d": [[1], 2],
    }
    payload = json.dumps(document, indent=1, ensure_ascii=False).encode()
    for size in (1, 2, 7, len(payload)):
        chunks = json_cutter._buffer_chunks(
            payload[offset : offset + size] for offset in range(0, len(payload), size)
        )
        *elements, (_, _, envelope) = json_cutter._iter_document_parts(chunks)
        assert json.loads(envelope) == {**document, "a": [1], "features": [2], "d": [3]}
        assert [json.loads(element) for _, _, element in elements] == [
            *document["features"],
            [1],
            2,
        ]


@pytest.mark.parametrize("stored", ["as files", "in a table"])
def test_files_are_accepted_or_rejected_in_full(spark, tmp_path, stored):
    bodies = [
        cities.make_feature_file(FEATURES),
        *MALFORMED_GEOJSON,
        f"\n {VALID_GEOJSON}\n",
    ]
    if stored == "as files":
        for i, body in enumerate(bodies):
            (tmp_path / f"map {i:02d}.json").write_text(body)
        files = load_files_from_path(spark, str(tmp_path))
    else:
        dataset_dir = cities.write_city(
            tmp_path, tax_map_files=list(enumerate(bodies, 1))
        )
        files = load_files_from_table(RawTables(spark, dataset_dir), "tax_map_files")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        features_df, rejected_df = files.read()
    assert parse_features(features_df) == [
        *((1, f) for f in FEATURES),
        *((len(bodies), f) for f in FEATURES[:3]),
    ]
    assert to_sorted_tuples(rejected_df) == [
        (file_id, "bad_json") for file_id in range(2, len(bodies))
    ]


def test_line_delimited_geojson_preserves_order_across_partitions(spark, tmp_path):
    (tmp_path / "a.geojsonl").write_text("\n\n".join(map(json.dumps, FEATURES)))
    (tmp_path / "b.geojsonl").write_text(f"{json.dumps(FEATURES[0])}\n{{")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        features_df, rejected_df = load_files_from_path(spark, str(tmp_path)).read()
    assert parse_features(features_df) == [(1, feature) for feature in FEATURES]
    assert to_sorted_tuples(rejected_df) == [(2, "bad_json")]


def test_tax_map_features_match_shapes_from_table(spark, folder_of, tmp_path):
    features_df = maps.tax_map_features(spark, folder_of("awkward"), str(tmp_path))
    shapes_df = maps.block_shapes(spark, folder_of("awkward")).filter("ord > 953")
    expected_df = shapes_df.selectExpr("1001 - ord", *shapes_df.columns[1:])
    assert to_sorted_tuples(
        features_df.filter("file_id > 0").drop("file_id", "boro_cd")
    ) == to_sorted_tuples(expected_df)
    edge_cases_df = features_df.filter("file_id < 0").select(
        "feature_no", "boro", "block", "boro_cd", "has_shape"
    )
    assert to_sorted_tuples(edge_cases_df) == [
        (1, 1, None, None, False),
        (2, None, None, None, False),
        (3, None, None, None, True),
        (4, 1, 3, 7, False),
    ]
    reasons = [
        "no_body",
        "bad_json",
        "bad_json",
        "bad_json",
        "other_crs",
        "not_a_collection",
    ]
    assert to_sorted_tuples(
        Store(spark, tmp_path / "tax_map_files").read("quarantine")
    ) == [*enumerate(reasons)]


def iter_valid_features(spark, dataset_dir, table):
    for file_id, body in to_sorted_tuples(RawTables(spark, dataset_dir).read(table)):
        try:
            document = json.loads(body or "")
        except ValueError:
            continue
        crs_name = document.get("crs", {}).get("properties", {}).get("name", ":2263")
        if document["type"] == "FeatureCollection" and crs_name.endswith(":2263"):
            yield from (
                (file_id, *numbered_feature)
                for numbered_feature in enumerate(document["features"], 1)
            )


@pytest.mark.parametrize("tables", ["awkward", "sf0.01"])
def test_lookup_keeps_first_feature_per_street_pair_in_file_order(
    spark, folder_of, tables
):
    candidates_by_pair = defaultdict(list)
    for file_id, feature_no, feature in iter_valid_features(
        spark, folder_of(tables), "intersection_files"
    ):
        geometry, names = feature["geometry"] or {}, feature["properties"].get(
            "streets"
        )
        coords = (
            geometry.get("coordinates", [])[:2]
            if geometry.get("type") == "Point"
            else []
        )
        if (
            isinstance(names, list)
            and sum(isinstance(coord, int | float) for coord in coords) == 2
        ):
            for pair in set(
                permutations([name for name in names if name is not None], 2)
            ):
                candidates_by_pair[pair].append(
                    (file_id, feature_no, *map(float, coords))
                )
    expected = [
        (*pair, *candidates[0], len(candidates))
        for pair, candidates in candidates_by_pair.items()
    ]
    assert_same_rows(
        streets.file_intersection_lookup(spark, folder_of(tables)), expected
    )


def test_panel_from_map_files_matches_panel_from_equivalent_tables(spark, folder_of):
    dataset_dir = folder_of("sf0.01")

    def try_parse_int(value):
        try:
            return int(float(value)) if float(value).is_integer() else None
        except (TypeError, ValueError):
            return None

    block_rows = []
    for _, _, feature in iter_valid_features(spark, dataset_dir, "tax_map_files"):
        codes = map((feature.get("properties") or {}).get, ("BORO", "BLOCK", "boro_cd"))
        block_rows.append(
            (
                len(block_rows),
                *map(try_parse_int, codes),
                json.dumps(feature["geometry"]),
            )
        )
    city = City(spark, dataset_dir)
    city.tax_map = create_df(spark, block_rows, SCHEMAS["tax_blocks"])
    lookup_df = streets.file_intersection_lookup(spark, dataset_dir).selectExpr(
        "street_a AS main_street", "street_b AS cross_street", "0 AS nodeid", "x", "y"
    )
    city.midpoints = geocoding.join_endpoint_nodes(
        geocoding.filter_eligible_segments(city.segments, 2), lookup_df
    )
    assert_same_rows(
        panels.panel_from_map_files(spark, dataset_dir), city.panel.toArrow()
    )
