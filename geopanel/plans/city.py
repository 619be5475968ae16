"""Pipeline steps shared by most analyses, built from one directory of raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from geopanel.operators.shape_index import ShapeIndex
from geopanel.plans import (
    adjacency,
    blocks,
    cases,
    districts,
    geocoding,
    panel,
    permits,
    routes,
    streets,
)
from geopanel.session import (
    materialize,
    new_workspace_path,
    repartition_for_parsing,
    run_concurrently,
)
from geopanel.sources import geojson
from geopanel.sources.store import Store
from geopanel.sources.tables import RawTables
from geopanel.study import Study


class City:
    """Datasets derived from a city's raw tables for a study, each built lazily and memoized.

    Given the ``workspace`` of a panel job with the same study, it reads that job's panel instead of
    rebuilding it, and stores analysis outputs in that workspace.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        study: Study | None = None,
        workspace: str | None = None,
    ) -> None:
        self.spark = spark
        self.tables = RawTables(spark, data_dir)
        self.study = study or Study()
        self._workspace = workspace

    def store(self, name: str) -> Store:
        """Return the named store in the workspace, if set, or a new one in the shared directory."""
        return Store(
            self.spark, f"{self._workspace or new_workspace_path(self.spark)}/{name}"
        )

    def prepare(self, *steps: str) -> City:
        """Build the named independent steps concurrently."""
        run_concurrently(
            self.spark, *(lambda step=step: getattr(self, step) for step in steps)
        )
        return self

    @cached_property
    def case_points(self) -> DataFrame:
        """The study's complaints that have a location, including duplicates."""
        return cases.get_case_points(
            cases.filter_to_study(self.tables.read("service_requests"), self.study)
        )

    @cached_property
    def segments(self) -> DataFrame:
        """All street segments listed on the study's permits."""
        study_permits = permits.in_study(self.tables.read("film_permits"), self.study)
        return permits.segments(
            permits.parse_intervals(repartition_for_parsing(study_permits))
        )

    @cached_property
    def name_map(self) -> DataFrame:
        """The mapping from short street names to full names."""
        return streets.name_map(self.tables.read("street_altnames"))

    @cached_property
    def node_names(self) -> DataFrame:
        """The full street names at each node."""
        return streets.count_names_per_node(
            self.tables.read("node_stnames"), self.name_map
        )

    @cached_property
    def street_index(self) -> DataFrame:
        """The lookup table of street intersections."""
        return materialize(
            streets.street_index(self.node_names, self.tables.read("street_nodes"))
        )

    @cached_property
    def midpoints(self) -> DataFrame:
        """Geocoding results for eligible segments, including those with unmatched endpoints."""
        self.prepare("street_index", "segments")
        eligible_segments = geocoding.filter_eligible_segments(
            self.segments, self.study.min_segments
        )
        return geocoding.midpoints(eligible_segments, self.street_index)

    @cached_property
    def located(self) -> DataFrame:
        """The `midpoints` rows with both endpoints geocoded."""
        return self.midpoints.filter(geocoding.IS_GEOCODED)

    @cached_property
    def sites(self) -> DataFrame:
        """The coordinates and permit interval of each `located` segment."""
        return materialize(
            self.located.select("row_id", "x", "y", "start_time", "end_time")
        )

    @cached_property
    def described_sites(self) -> DataFrame:
        """The `sites` with their segment numbers and permit attributes."""
        permit_cols = [
            "eventid",
            "eventtype",
            "category",
            "subcategoryname",
            "start_time",
            "end_time",
        ]
        return materialize(
            self.located.select("row_id", *permit_cols, "segment_no", "x", "y")
        )

    @cached_property
    def shooting_days(self) -> DataFrame:
        """The `sites` expanded to one row per shooting day."""
        return permits.shooting_days(self.sites, self.study)

    @cached_property
    def held(self) -> DataFrame:
        """The street stretches reserved by the `located` segments."""
        return materialize(routes.get_held_stretches(self.located))

    @cached_property
    def edges(self) -> DataFrame:
        """The valid edges of the street network."""
        return materialize(routes.filter_valid_edges(self.tables.read("street_edges")))

    @cached_property
    def routes(self) -> DataFrame:
        """The route of each `held` stretch along its own street, where one exists."""
        self.prepare("held", "edges")
        return materialize(
            routes.find_street_routes(self.held, self.edges, self.name_map)
        )

    @cached_property
    def tax_map(self) -> DataFrame:
        """The features of the tax map."""
        return self.tables.read("tax_blocks")

    @cached_property
    def district_layer(self) -> DataFrame:
        """The features of the valid district files."""
        files = repartition_for_parsing(self.tables.read("district_files"))
        return districts.extract_district_features(geojson.validate_collections(files))

    @cached_property
    def district_outlines(self) -> DataFrame:
        """The `district_layer` with its geometry parsed into ``polygons``."""
        return geojson.parse_shapes(self.district_layer)

    @cached_property
    def panel_blocks(self) -> DataFrame:
        """The blocks of the panel, with their districts."""
        return blocks.get_blocks_with_district(self.tax_map)

    @cached_property
    def feature_index(self) -> ShapeIndex:
        """A spatial index of the tax map for counting points near each feature."""
        return blocks.feature_index(self.tax_map, self.study.radius)

    @cached_property
    def ground_index(self) -> ShapeIndex:
        """A spatial index of the tax map for counting points once per block."""
        return blocks.ground_index(self.tax_map, self.study.radius)

    @cached_property
    def neighbours(self) -> DataFrame:
        """The ordered pairs of blocks that touch or face each other across a street."""
        return materialize(adjacency.neighbours(self.tax_map))

    @cached_property
    def panel(self) -> DataFrame:
        """Filming locations (``permits``) and complaints (``cases_311``) per block and day."""
        if self._workspace:
            result_store = self.store(panel.RESULT_STORE)
            if result_store.note("study") == self.study.as_note():
                return result_store.read(panel.PANEL_TABLE)
        self.prepare("shooting_days", "feature_index", "case_points")
        counts = panel.count_activity(
            self.feature_index, self.shooting_days, self.case_points
        )
        return panel.build_dense_panel(self.panel_blocks, counts, self.study)
