"""End-to-end tests for the panel job against hand-computed results for a small city."""

import csv
import dataclasses
import json
from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException

from geopanel import Study, cli
from geopanel.jobs import extract
from geopanel.jobs.panel import PANEL_TABLE, get_result_store, run_panel_job
from geopanel.plans import blocks, panel, zones
from geopanel.plans.city import City
from geopanel.plans.faults import MalformedInputError
from geopanel.queries import definitions, effects, panels
from geopanel.sources.store import Store
from geopanel.sources.tables import RawTables
from tests import cities
from tests.support import (
    AGGRESSIVE_SKEW_JOIN_SETTINGS,
    assert_same_rows,
    get_executed_plan,
    settings,
    to_sorted_tuples,
)

THREE_DAY_STUDY = Study("2023-8-1", "2023-8-3")
EXPECTED_PANEL_ROWS = [
    (boro, block, date(2023, 8, 1 + day), district, permits[day], cases[day])
    for boro, block, district, permits, cases in [
        (1, 1, 101, (2, 2, 0), (1, 0, 2)),
        (1, 2, 101, (1, 2, 0), (1, 1, 0)),
        (2, 1, 201, (0, 0, 0), (0, 1, 0)),
        (2, 2, 201, (0, 0, 0), (1, 0, 0)),
        (3, 1, 301, (0, 0, 0), (1, 0, 1)),
    ]
    for day in range(3)
]


@pytest.fixture
def tiny(spark, folder_of):
    return RawTables(spark, folder_of("tiny"))


def get_stage_folders(spark, workspace):
    stages = ("cases", "permits", "intersection_lookup")
    return {name: Store(spark, workspace / name).folders("rows") for name in stages}


def test_rerun_reuses_stages_and_refresh_preserves_lookup(spark, tiny, tmp_path):
    result_store = run_panel_job(tiny, str(tmp_path), THREE_DAY_STUDY)
    assert to_sorted_tuples(result_store.read(PANEL_TABLE)) == EXPECTED_PANEL_ROWS
    assert to_sorted_tuples(result_store.read("quarantine").drop("raw_values")) == [
        ("cases", 11, None, "bad_location"),
        ("permits", 3, 2, "not_located"),
    ]
    initial_folders = get_stage_folders(spark, tmp_path)

    with pytest.raises(MalformedInputError, match="bad_location in row 11"):
        run_panel_job(tiny, str(tmp_path), THREE_DAY_STUDY, strict=True)
    assert (
        to_sorted_tuples(
            run_panel_job(tiny, str(tmp_path), THREE_DAY_STUDY).read(PANEL_TABLE)
        )
        == EXPECTED_PANEL_ROWS
    )
    assert get_stage_folders(spark, tmp_path) == initial_folders

    one_day_study = Study("2023-8-3", "2023-8-3", radius=60, min_segments=1)
    run_panel_job(tiny, str(tmp_path), one_day_study, refresh=True)
    assert to_sorted_tuples(result_store.read(PANEL_TABLE))[:2] == [
        (1, 1, date(2023, 8, 3), 101, 1, 2),
        (1, 2, date(2023, 8, 3), 101, 0, 0),
    ]
    reused_stages = [
        name
        for name, folders in get_stage_folders(spark, tmp_path).items()
        if folders == initial_folders[name]
    ]
    assert reused_stages == ["intersection_lookup"]


def test_restart_reuses_completed_stages(spark, tiny, tmp_path):
    source_feed = extract.table_feed(tiny, "service_requests")
    failing_df = source_feed.read().where(
        "if(row_id < 9, true, raise_error('connection lost'))"
    )
    failing_feed = dataclasses.replace(source_feed, read=lambda: failing_df)
    with pytest.raises(PySparkException, match="connection lost"):
        run_panel_job(tiny, str(tmp_path), THREE_DAY_STUDY, case_feed=failing_feed)
    folders_after_failure = get_stage_folders(spark, tmp_path)
    assert folders_after_failure["permits"] and not folders_after_failure["cases"]
    assert not get_result_store(spark, str(tmp_path)).has(PANEL_TABLE)

    assert (
        to_sorted_tuples(
            run_panel_job(tiny, str(tmp_path), THREE_DAY_STUDY).read(PANEL_TABLE)
        )
        == EXPECTED_PANEL_ROWS
    )
    assert (
        get_stage_folders(spark, tmp_path)["permits"]
        == folders_after_failure["permits"]
    )


def test_reads_maps_from_geojson_files(spark, tiny, tmp_path):
    city = cities.tiny_city()
    features = [
        {
            "type": "Feature",
            "properties": {
                "BORO": str(boro),
                "BLOCK": block,
                "boro_cd": district and float(district),
            },
            "geometry": json.loads(geometry),
        }
        for _, boro, block, district, geometry in [
            *city["tax_blocks"],
            (7, 1, 2, 999, "null"),
        ]
    ]
    (tax_map_dir := tmp_path / "tax map").mkdir()
    for name, part in {"part a": features[:7], "part b": features[7:]}.items():
        (tax_map_dir / name).write_text(
            json.dumps({"type": "FeatureCollection", "features": part})
        )
    (tax_map_dir / "part c").write_text(cities.make_feature_file(features)[:-1])
    # The features have no IDs, so deduplication must keep the first intersection of each street pair.
    locations = [(3, 700, 150), (1, 0, 150), (2, 300, 150), (1, -9000, -9000)]
    intersections = [
        cities.make_intersection([f"{n} AVENUE", "A STREET"], x, y)
        for n, x, y in locations
    ]
    (intersections_path := tmp_path / "crossings.geojson").write_text(
        cities.make_feature_file(intersections)
    )

    feeds = {name: city[name] for name in ("service_requests", "film_permits")}
    result_store = run_panel_job(
        RawTables(spark, cities.write_city(tmp_path / "feeds", **feeds)),
        str(tmp_path / "work"),
        THREE_DAY_STUDY,
        tax_map_geojson=str(tax_map_dir),
        intersections_geojson=str(intersections_path),
    )
    assert to_sorted_tuples(result_store.read(PANEL_TABLE)) == EXPECTED_PANEL_ROWS
    bad_files_df = result_store.read("quarantine").where("reason = 'bad_file'")
    assert to_sorted_tuples(bad_files_df.select("feed", "row_id")) == [
        ("tax_map_files", 3)
    ]


def test_zone_panel_supports_custom_layers_keys_and_column_names(spark, tiny):
    city = City(spark, tiny.folder, THREE_DAY_STUDY)
    points_by_column = {"permits": city.shooting_days, "cases_311": city.case_points}
    block_panel_df = panel.build_zone_panel(
        city.tax_map,
        points_by_column,
        THREE_DAY_STUDY,
        keys=blocks.BLOCK,
        kept=["boro_cd"],
    )
    assert (
        to_sorted_tuples(block_panel_df.where("boro_cd IS NOT NULL"))
        == EXPECTED_PANEL_ROWS
    )

    layer_df = city.tax_map.where("boro > 1").toDF(
        "place", "x", "first lot", "date", "geometry"
    )
    options = {
        "keys": ["x"],
        "kept": ["first lot", "date"],
        "order": ["place"],
        "date": "day",
    }
    borough_panel_df = panel.build_zone_panel(
        layer_df, {"all calls": city.case_points}, THREE_DAY_STUDY, **options
    )
    assert borough_panel_df.columns == ["x", "day", "first lot", "date", "all calls"]
    assert to_sorted_tuples(borough_panel_df) == [
        (boro, date(2023, 8, 1 + day), 1, district, calls[day])
        for boro, district, calls in [(2, 201, (1, 1, 0)), (3, 301, (1, 0, 1))]
        for day in range(3)
    ]
    with pytest.raises(ValueError, match="name of its own"):
        panel.build_zone_panel(
            layer_df, {"DAY": city.case_points}, THREE_DAY_STUDY, **options
        )


def test_date_spine_supports_custom_key_and_date_column(spark, tiny):
    city = City(spark, tiny.folder, THREE_DAY_STUDY)
    spine_df = panel.build_date_spine(
        zones.get_zones(city.tax_map, ["boro"], []), THREE_DAY_STUDY, ["boro"], "day"
    )
    index = zones.feature_index(city.tax_map, ["boro"], 200)
    counts_df = panel.add_nearby_counts(
        spine_df, index, city.case_points, "calls", date="day"
    )
    assert to_sorted_tuples(
        counts_df.where("boro = 3").selectExpr("day(day)", "calls")
    ) == [(1, 1), (2, None), (3, 1)]


def test_saved_panel_is_readable_by_queries_and_duckdb(spark, tiny, tmp_path):
    for _ in range(2):
        run_panel_job(tiny, str(tmp_path))
    monthly_counts_sql = f"SELECT month(month), count(*) FROM '{tmp_path}/results/{PANEL_TABLE}/*/*.parquet'"
    assert to_sorted_tuples(
        duckdb.sql(f"{monthly_counts_sql} GROUP BY 1").fetchall()
    ) == [(8, 155), (9, 150), (10, 155)]
    result_df = effects.block_filming_lift(spark, "no/such/folder", str(tmp_path))
    assert_same_rows(result_df, effects.block_filming_lift(spark, tiny.folder))


def test_shifted_date_window_matches_sql_definition(spark, folder_of, sql_on):
    default_sql = definitions.build_sql_statement("activity_panel")
    shifted_sql = default_sql.replace("2023-08-01", "2023-09-01").replace(
        "2023-10-31", "2023-11-15"
    )
    refreshed_df = panels.panel_window_refresh(spark, folder_of("awkward"))
    assert_same_rows(refreshed_df, sql_on("awkward").query(shifted_sql))


def test_count_columns_can_be_added_in_any_order(spark, tiny):
    city = City(spark, tiny.folder, THREE_DAY_STUDY)
    points_by_column = {"cases_311": city.case_points, "permits": city.shooting_days}
    panel_df = panel.build_date_spine(city.panel_blocks, THREE_DAY_STUDY)
    for name, points_df in points_by_column.items():
        panel_df = panel.add_nearby_counts(
            panel_df, city.feature_index, points_df, name
        )
    filled_df = panel_df.fillna(0).select(
        *panel.BLOCK_DAY_KEYS, "boro_cd", "permits", "cases_311"
    )
    assert to_sorted_tuples(filled_df) == EXPECTED_PANEL_ROWS
    with pytest.raises(ValueError, match="already has"):
        panel.add_nearby_counts(
            panel_df, city.feature_index, city.case_points, "permits"
        )


def test_plan_uses_equi_joins_and_pruned_scans(spark, tiny):
    city = City(spark, tiny.folder, THREE_DAY_STUDY)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plans = get_executed_plan(city.panel) + get_executed_plan(city.midpoints)
    for forbidden_term in (
        "Cartesian",
        "NestedLoop",
        "Python",
        "Pandas",
        "SinglePartition",
        "descriptor",
    ):
        assert forbidden_term not in plans
    assert (
        "GreaterThanOrEqual(created_date,2023-08-01)" in plans and "In(agency" in plans
    )


def test_skew_join_splits_dense_grid_cell(spark, tiny):
    points_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, id / 200, id * 7D) AS x", "pmod(hash(id), 900) + 0D AS y"
    )
    index = blocks.ground_index(tiny.read("tax_blocks"), 200)
    with settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_executed_plan(
            index.near(points_df).groupBy("block").count()
        )


def test_radius_sensitivity_does_not_shuffle_point_block_pairs(spark, tiny):
    plan_lines = get_executed_plan(
        panels.radius_sensitivity(spark, tiny.folder)
    ).splitlines()
    final_agg_idx, partial_agg_idx = (
        i for i, line in enumerate(plan_lines) if "bit_xor" in line
    )
    assert not any(
        "Exchange" in line for line in plan_lines[final_agg_idx:partial_agg_idx]
    )
    assert not any(
        "Exchange" in line and "x#" in line and "block#" in line for line in plan_lines
    )


def test_command_line(spark, tiny, tmp_path, capsys):
    workspace = str(tmp_path / "work")
    output_dir = str(tmp_path / "out")
    cli.main(
        ["panel", tiny.folder, workspace, "--start", "2023-8-1", "--end", "2023-8-3"]
    )
    cli.main(["export", workspace, output_dir])
    export_dir = Path(capsys.readouterr().out.splitlines()[-1])
    csv_contents = [path.read_text() for path in export_dir.glob("*.csv")]
    rows = [row for text in csv_contents for row in csv.DictReader(text.splitlines())]
    assert sorted(tuple(row.values()) for row in rows) == [
        tuple(map(str, row)) for row in EXPECTED_PANEL_ROWS
    ]

    cli.main(["list"])
    cli.main(["query", "street_name_map", tiny.folder])
    stdout = capsys.readouterr().out
    assert "activity_panel" in stdout and "CITY BOUNDARY" in stdout
    with pytest.raises(SystemExit, match="no table 'points_by_block'"):
        cli.main(["export", str(tmp_path / "nowhere"), output_dir])
