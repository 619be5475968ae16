"""Build intersections, lookups, blocks and districts from street tables and map files."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from geopanel.functions.columns import named_exprs
from geopanel.functions.parsing import whole_number
from geopanel.operators.keyed import replicate_rows
from geopanel.plans import districts, streets
from geopanel.session import materialize, new_workspace_path, repartition_for_parsing
from geopanel.sources import geojson
from geopanel.sources.map_files import MapFiles
from geopanel.sources.store import Store, stage_tables
from geopanel.sources.tables import RawTables

INTERSECTION_PROPERTIES = "nodeid bigint, streets array<string>"
LOOKUP_PROPERTIES = "street_a string, street_b string, nodeid bigint, copies bigint"

_FEATURE_KEY = ["file_id", "feature_no"]
_LOG = logging.getLogger(__name__)


def read_intersections(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read exported intersections as ``nodeid``, ``streets``, ``x``, ``y`` and raw point JSON."""
    files = geojson.validate_collections(
        geojson.read_whole_files(spark, paths), strict=True
    )
    return geojson.parse_point_features(
        geojson.explode_features(files), INTERSECTION_PROPERTIES
    )


def tax_map_features(features: DataFrame) -> DataFrame:
    """Parse each ``feature`` string into ``boro``, ``block``, ``boro_cd`` and ``geometry``."""
    return geojson.parse_features(
        features, "BORO string, BLOCK string, boro_cd string"
    ).select(
        *_FEATURE_KEY,
        whole_number("BORO").try_cast("int").alias("boro"),
        whole_number("BLOCK").alias("block"),
        whole_number("boro_cd").alias("boro_cd"),
        "geometry",
    )


def index_from_features(features: DataFrame) -> DataFrame:
    """Build a street index from point features with a ``streets`` property.

    ``nodeid`` is the feature's position in the files, so lookups use the first match in file order.
    """
    points = geojson.parse_point_features(features, "streets array<string>")
    index = streets.build_index_from_name_lists(
        points.withColumn("nodeid", struct(*_FEATURE_KEY))
    )
    return index.filter("street IS NOT NULL")


class Basemap:
    """Datasets derived from the static maps, persisted in a workspace or the shared directory.

    Each dataset and its dependencies are built only if no completed stage exists. With
    ``refresh``, each is rebuilt the first time it is requested from this instance.
    """

    def __init__(
        self, tables: RawTables, workspace: str | None, refresh: bool = False
    ) -> None:
        self._tables = tables
        self._workspace = workspace or new_workspace_path(tables.spark)
        self._refresh = refresh
        self._stores: dict[str, Store] = {}

    def name_map(self) -> DataFrame:
        """Return the mapping from short street names to full names."""
        return self._saved(
            "name_map", lambda: streets.name_map(self._tables.read("street_altnames"))
        ).read("rows")

    def node_names(self) -> DataFrame:
        """Return the full street names at each node."""
        return self._saved(
            "node_names",
            lambda: streets.count_names_per_node(
                self._tables.read("node_stnames"), self.name_map()
            ),
        ).read("rows")

    def intersections(self) -> DataFrame:
        """Return the nodes that are intersections, each with its ``streets`` array."""
        node_names = self.node_names()
        intersection_nodes = streets.intersections(
            node_names, self._tables.read("street_nodes")
        )
        return streets.collect_street_names(node_names, intersection_nodes)

    def export_intersections(self) -> DataFrame:
        """Write `intersections` as GeoJSON FeatureCollection files and read them back."""

        def build() -> DataFrame:
            properties = ["nodeid", "streets"]
            points = geojson.to_features(
                self.intersections(), geojson.POINT_GEOMETRY, properties
            )
            return geojson.to_feature_collections(points)

        export_store = self._saved("intersections", build, "json_files")
        return read_intersections(self._tables.spark, export_store.patterns("rows"))

    def pair_lookup(self) -> DataFrame:
        """Return ordered street pairs with coordinates: n * (n - 1) rows for a node with n names.

        The lookup is stored as GeoJSON, with duplicate rows as one feature with a ``copies`` count.
        """
        columns = ["street_a", "street_b", "nodeid"]

        def build() -> DataFrame:
            index = materialize(
                streets.build_index_from_name_lists(self.export_intersections())
            )
            pairs = streets.generate_street_pairs(index)
            return geojson.to_features(
                pairs, geojson.POINT_GEOMETRY, [*columns, "copies"]
            )

        export_store = self._saved("intersection_pairs", build, "json_lines")
        lines = geojson.read_feature_lines(
            self._tables.spark, export_store.patterns("rows")
        )
        lookup = geojson.parse_point_features(lines, LOOKUP_PROPERTIES)
        return replicate_rows(lookup, "copies").select(*columns, "x", "y")

    def street_index(self, files: MapFiles | None = None) -> DataFrame:
        """Return the compact intersection lookup used for geocoding.

        It is built from the intersection ``files`` if given, otherwise from the street tables.
        """
        if files:
            return self._from_files("intersection_files", files, index_from_features)

        def build() -> DataFrame:
            read = self._tables.read
            name_map = streets.name_map(read("street_altnames"))
            node_names = streets.count_names_per_node(read("node_stnames"), name_map)
            return streets.street_index(node_names, read("street_nodes"))

        return self._saved("intersection_lookup", build).read("rows")

    def first_pairs(self, files: MapFiles) -> DataFrame:
        """Return the first feature and ``features`` count per ordered street pair in ``files``."""

        def build() -> dict[str, DataFrame]:
            pair_keys = ["street_a", "street_b"]
            agg_exprs = named_exprs(
                first="min(struct(nodeid.*, x, y))", features="count(*)"
            )
            pairs = (
                streets.generate_street_pairs(self.street_index(files))
                .groupBy(*pair_keys)
                .agg(*agg_exprs)
            )
            return {"rows": pairs.select(*pair_keys, "first.*", "features")}

        return self._stage("first_pairs", build, origin=files.origin).read("rows")

    def tax_map(self, files: MapFiles | None = None) -> DataFrame:
        """Return tax map features from the raw table, or from ``files`` parsed once and staged."""
        if files is None:
            return self._tables.read("tax_blocks")
        features = self._from_files("tax_map_files", files, tax_map_features)
        return features.withColumn("ord", struct(*_FEATURE_KEY))

    def refused_files(self) -> dict[str, DataFrame]:
        """Return quarantined files (``file_id``, ``reason``) per map this instance read from files."""
        stages = self._stores.items()
        return {
            name: store.read("quarantine")
            for name, store in stages
            if name.endswith("_files")
        }

    def district_outlines(self) -> DataFrame:
        """Return features from valid district boundary files. Invalid files go to ``quarantine``."""

        def build() -> dict[str, DataFrame]:
            files = geojson.validate_collections(
                repartition_for_parsing(self._tables.read("district_files"))
            )
            rejected_files = files.filter("reason IS NOT NULL").drop("features")
            return {
                "rows": districts.parse_district_boundaries(files),
                "quarantine": rejected_files,
            }

        return self._stage("districts", build).read("rows")

    def enriched_tax_map(self) -> DataFrame:
        """Return the tax map with each feature's district assigned from the district boundaries."""

        def build() -> DataFrame:
            index = districts.build_district_index(self.district_outlines())
            return districts.assign_districts(self._tables.read("tax_blocks"), index)

        return self._saved("tax_map", build).read("rows")

    def _from_files(
        self, name: str, files: MapFiles, parse: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        def build() -> dict[str, DataFrame]:
            features, rejected_files = files.read()
            if rejected_count := rejected_files.count():
                _LOG.warning(
                    "quarantining %d unusable files of %s", rejected_count, files.origin
                )
            return {"rows": parse(features), "quarantine": rejected_files}

        return self._stage(name, build, origin=files.origin).read("rows")

    def _saved(
        self, name: str, build: Callable[[], DataFrame], file_format: str = "parquet"
    ) -> Store:
        return self._stage(name, lambda: {"rows": build()}, file_format)

    def _stage(
        self,
        name: str,
        build: Callable[[], dict[str, DataFrame]],
        file_format: str = "parquet",
        origin: str | None = None,
    ) -> Store:
        if name not in self._stores:
            self._stores[name] = stage_tables(
                self._tables.spark,
                f"{self._workspace}/{name}",
                build,
                settings={"origin": origin or self._tables.folder},
                refresh=self._refresh,
                file_format=file_format,
            )
        return self._stores[name]
