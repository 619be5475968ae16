"""Command-line interface: ``python -m geopanel {panel,export,query,list}``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from geopanel.jobs import exports, extract
from geopanel.jobs.panel import PANEL_TABLE, get_result_store, run_panel_job
from geopanel.queries.catalog import QUERIES
from geopanel.session import build_session
from geopanel.sources.page_requests import Endpoint
from geopanel.sources.store import MissingTableError, Store
from geopanel.sources.tables import RawTables
from geopanel.study import Study


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("geopanel").setLevel(logging.INFO)
    try:
        options.run(options)
    except (ValueError, MissingTableError, FileExistsError) as error:
        raise SystemExit(f"geopanel: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="geopanel")
    subparsers = parser.add_subparsers(required=True)

    panel = subparsers.add_parser(
        "panel", help="extract the feeds, build the panel and save it"
    )
    panel.set_defaults(run=_run_panel)
    panel.add_argument("data_dir", help="the folder of the raw tables")
    panel.add_argument("workspace", help="the folder for stages and results")
    panel.add_argument("--start", default=Study.start, help="the first day")
    panel.add_argument("--end", default=Study.end, help="the last day")
    panel.add_argument("--radius", type=float, default=Study.radius, help="in feet")
    panel.add_argument("--agencies", nargs="+", default=Study.agencies)
    panel.add_argument("--excluded-types", nargs="*", default=Study.excluded_types)
    panel.add_argument("--min-segments", type=int, default=Study.min_segments)
    panel.add_argument("--refresh", action="store_true", help="extract the feeds again")
    panel.add_argument(
        "--refresh-basemap", action="store_true", help="rebuild the street lookup"
    )
    panel.add_argument("--strict", action="store_true", help="fail on unreadable input")
    panel.add_argument(
        "--tax-map", help="GeoJSON to use instead of the tax_blocks table"
    )
    panel.add_argument(
        "--intersections", help="GeoJSON to use instead of the street tables"
    )
    panel.add_argument(
        "--service",
        nargs=3,
        metavar=("URL", "CASES", "PERMITS"),
        help="pull these two resources instead of reading the feed tables;"
        " API_KEY and API_SECRET are sent if both are set",
    )

    export = subparsers.add_parser(
        "export", help="write the saved panel for use elsewhere"
    )
    export.set_defaults(run=_run_export)
    export.add_argument("workspace")
    export.add_argument("output", help="the folder to publish in")
    export.add_argument("--format", choices=exports.OUTPUT_FORMATS, default="csv")
    export.add_argument("--table", help="the name to save under")

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.set_defaults(run=_run_query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--workspace", help="where to keep stages and models, and to find a saved panel"
    )
    query.add_argument(
        "--output", help="the folder to publish in; otherwise some rows are shown"
    )
    query.add_argument("--format", choices=exports.OUTPUT_FORMATS, default="table")

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        run=_list
    )
    return parser


def _run_panel(options: argparse.Namespace) -> None:
    study = Study(
        options.start,
        options.end,
        options.radius,
        options.agencies,
        options.excluded_types,
        options.min_segments,
    )
    spark, feeds = build_session(), {}
    if options.service:
        url, case_resource, permit_resource = options.service
        auth = {
            "key": os.environ.get("API_KEY"),
            "secret": os.environ.get("API_SECRET"),
        }
        feeds["case_feed"] = extract.remote_case_feed(
            spark, Endpoint(url, case_resource, **auth), study
        )
        feeds["permit_feed"] = extract.remote_permit_feed(
            spark, Endpoint(url, permit_resource, **auth), study
        )
    result_store = run_panel_job(
        RawTables(spark, options.data_dir),
        options.workspace,
        study,
        tax_map_geojson=options.tax_map,
        intersections_geojson=options.intersections,
        refresh=options.refresh,
        refresh_basemap=options.refresh_basemap,
        strict=options.strict,
        **feeds,
    )
    print(*result_store.folders(PANEL_TABLE))


def _run_export(options: argparse.Namespace) -> None:
    spark = build_session()
    result_store = get_result_store(spark, options.workspace)
    output_store = Store(spark, options.output)
    exports.save_dataset(
        result_store.read(PANEL_TABLE), output_store, options.format, options.table
    )
    print(*output_store.folders(options.table or exports.DEFAULT_TABLE))


def _run_query(options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    query_kwargs = {"workspace": options.workspace} if options.workspace else {}
    if query_kwargs and "workspace" not in inspect.signature(query).parameters:
        raise ValueError(f"{options.name} has no use for a workspace")
    spark = build_session()
    result = query(spark, options.data_dir, **query_kwargs)
    if options.output:
        output_store = Store(spark, options.output)
        exports.save_dataset(result, output_store, options.format, options.name)
        print(*output_store.folders(options.name))
    else:
        result.show()


def _list(options: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {query.__doc__.splitlines()[0]}")
