"""Queries for building the street basemap and geocoding permit segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopanel.jobs.basemap import Basemap
from geopanel.plans import districts, faults, geocoding, permits, street_audit, streets
from geopanel.plans.city import City
from geopanel.session import materialize, run_concurrently
from geopanel.sources.map_files import load_files_from_table
from geopanel.sources.tables import RawTables

_SEGMENT_KEYS = ["row_id", "eventid", "segment_no"]


def street_name_map(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Map each short street name to all its full names."""
    return Basemap(RawTables(spark, data_dir), workspace).name_map()


def node_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the full street names and coordinates of every named node."""
    city = City(spark, data_dir)
    positions = streets.get_node_positions(city.tables.read("street_nodes"))
    return streets.with_joined_names(
        streets.collect_street_names(city.node_names, positions)
    )


def street_intersections(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run the basemap job to identify street intersections and export them as GeoJSON."""
    basemap = Basemap(RawTables(spark, data_dir), workspace)
    basemap.export_intersections()
    return streets.with_joined_names(basemap.intersections())


def intersection_geojson_export(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Export the intersections as FeatureCollection files, and list the exported features."""
    exported = Basemap(RawTables(spark, data_dir), workspace).export_intersections()
    return streets.with_joined_names(
        exported.select("nodeid", "streets", "x", "y", "feature", "file_name")
    )


def intersection_lookup(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build and save the intersection lookup table, keyed by ordered pair of street names."""
    return Basemap(RawTables(spark, data_dir), workspace).pair_lookup()


def file_intersection_lookup(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build and save the lookup from intersection files, keeping the first point for each pair."""
    tables = RawTables(spark, data_dir)
    basemap = Basemap(tables, workspace)
    return basemap.first_pairs(load_files_from_table(tables, "intersection_files"))


def basemap_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphaned IDs and names that joins between the street tables would silently drop."""
    city = City(spark, data_dir)
    street_names, nodes = map(city.tables.read, ("node_stnames", "street_nodes"))
    return street_audit.count_orphan_rows(street_names, nodes, city.name_map)


def ambiguous_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street pairs with multiple intersections, where permits may be geocoded incorrectly."""
    return street_audit.find_ambiguous_pairs(City(spark, data_dir).street_index)


def street_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group full street names that are transitively linked by shared short names."""
    return street_audit.group_street_aliases(City(spark, data_dir).name_map)


def segment_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoint intersections and midpoint of each held segment."""
    return City(spark, data_dir).midpoints.select(
        *_SEGMENT_KEYS, "from_node", "to_node", "x", "y"
    )


def shooting_day_locations(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Expand geocoded segments to one row per filming day; quarantine parse or geocode failures."""
    city = City(spark, data_dir, workspace=workspace)
    columns = ["segment", "start_time", "end_time", "from_node", "to_node", "x", "y"]
    midpoints = materialize(city.midpoints.select(*_SEGMENT_KEYS, *columns))
    invalid_segments = faults.union_faults(
        faults.find_malformed_segments(city.segments),
        faults.find_unlocated_segments(midpoints),
    )
    city.store("shooting_day_locations").commit(
        replace={"quarantine": invalid_segments}
    )
    segment_days = permits.shooting_days(
        midpoints.filter(geocoding.IS_GEOCODED), city.study
    )
    return segment_days.select(*_SEGMENT_KEYS, "date", "x", "y")


def geocode_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the permit street pairs with no matching intersection, with counts and reasons."""
    city = City(spark, data_dir).prepare("segments", "street_index")
    eligible_segments = geocoding.filter_eligible_segments(
        city.segments, city.study.min_segments
    )
    return street_audit.find_unmatched_street_pairs(
        eligible_segments, city.street_index
    )


def street_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best basemap match for each unknown street name on a permit."""
    city = City(spark, data_dir).prepare("segments", "street_index")
    return street_audit.suggest_street_names(city.segments, city.street_index)


def tolerant_geocoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode more segments by matching case-insensitively and accepting short street names."""
    city = City(spark, data_dir).prepare("segments", "street_index")
    geocoded = geocoding.geocode_with_aliases(
        city.segments, city.street_index, city.name_map
    )
    return geocoded.select(
        "row_id", "segment_no", "readable", "from_node", "to_node", "x", "y"
    )


def borough_aware_geocoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a permit's borough to disambiguate intersections with the same street names."""
    city = City(spark, data_dir)
    borough_index, _ = run_concurrently(
        spark,
        lambda: districts.build_borough_index(
            city.district_outlines, city.study.radius
        ),
        lambda: city.prepare("segments", "street_index"),
    )
    eligible_segments = geocoding.filter_eligible_segments(
        city.segments, city.study.min_segments
    )
    return geocoding.geocode_with_borough(
        eligible_segments, city.street_index, borough_index
    )
