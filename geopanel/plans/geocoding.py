"""Geocode the street segments reserved by permits using their endpoint intersections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from geopanel.functions.columns import evaluate_once, named_exprs
from geopanel.functions.parsing import ascii_label
from geopanel.operators.keyed import skew_join, distinct_join_keys
from geopanel.operators.shape_index import ShapeIndex
from geopanel.plans import permits
from geopanel.session import materialize

STREET_PAIR_KEYS = ["main_street", "cross_street"]
IS_GEOCODED = "from_node IS NOT NULL AND to_node IS NOT NULL"
MIDPOINT_EXPRS = ["from_x / 2 + to_x / 2 AS x", "from_y / 2 + to_y / 2 AS y"]


def filter_eligible_segments(segments: DataFrame, min_segments: int) -> DataFrame:
    """Keep parsed segments of permits with at least ``min_segments`` items, parsed or not."""
    return segments.filter(f"parsed AND segment_count >= {int(min_segments)}")


def get_endpoint_street_pairs(segments: DataFrame) -> DataFrame:
    """Return the distinct (``main_street``, ``cross_street``) pairs at segment endpoints."""
    cross_street_expr = "explode(array(from_street, to_street)) AS cross_street"
    return segments.selectExpr("main_street", cross_street_expr).distinct()


def find_intersection_nodes(pairs: DataFrame, street_index: DataFrame) -> DataFrame:
    """Return ``nodeid``, ``x`` and ``y`` for every intersection of each street pair.

    The street with fewer nodes is joined first, so a very common street name costs no more than
    the street that crosses it. A street intersects itself only at nodes that list it more than
    once.
    """
    node_counts = street_index.groupBy("street").count()
    for street_col in STREET_PAIR_KEYS:
        pairs = skew_join(
            pairs, node_counts.toDF(street_col, f"_{street_col}_nodes"), [street_col]
        )
    main_is_rarer = "_main_street_nodes <= _cross_street_nodes"
    ordered_pairs = pairs.selectExpr(
        *STREET_PAIR_KEYS,
        f"if({main_is_rarer}, main_street, cross_street) AS _rare",
        f"if({main_is_rarer}, cross_street, main_street) AS _common",
    )
    rare_street_nodes = street_index.selectExpr("street AS _rare", "nodeid")
    common_street_nodes = street_index.selectExpr(
        "street AS _common", "nodeid", "copies", "x", "y"
    )
    return (
        ordered_pairs.join(rare_street_nodes, "_rare")
        .join(common_street_nodes, ["nodeid", "_common"])
        .filter("_rare != _common OR copies > 1")
        .select(*STREET_PAIR_KEYS, "nodeid", "x", "y")
    )


def select_lowest_nodes(candidates: DataFrame, *extra_keys: str) -> DataFrame:
    """Select the candidate with the lowest ``nodeid`` per street pair and ``extra_keys``."""
    agg_exprs = {name: f"min_by({name}, nodeid)" for name in ("nodeid", "x", "y")}
    return candidates.groupBy(*extra_keys, *STREET_PAIR_KEYS).agg(
        *named_exprs(**agg_exprs)
    )


def join_endpoint_nodes(
    segments: DataFrame, nodes: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``from_node`` and ``to_node`` from ``nodes``, plus their midpoint ``x`` and ``y``.

    Endpoint coordinates are added as ``from_x``, ``from_y``, ``to_x`` and ``to_y``.
    """
    nodes = nodes.select(*extra_keys, *STREET_PAIR_KEYS, "nodeid", "x", "y")
    for end in ("from", "to"):
        join_keys = [*extra_keys, "main_street", f"{end}_street"]
        endpoint_nodes = nodes.toDF(*join_keys, f"{end}_node", f"{end}_x", f"{end}_y")
        segments = skew_join(segments, endpoint_nodes, join_keys, "left")
    return segments.selectExpr("*", *MIDPOINT_EXPRS)


def midpoints(segments: DataFrame, street_index: DataFrame) -> DataFrame:
    """Geocode segments by exact street name, breaking ties by the lowest node ID."""
    return join_endpoint_nodes(
        segments,
        select_lowest_nodes(
            find_intersection_nodes(get_endpoint_street_pairs(segments), street_index)
        ),
    )


def geocode_permits(
    raw_permits: DataFrame, street_index: DataFrame, min_segments: int
) -> DataFrame:
    """Parse raw permits and return the eligible segments that `midpoints` can geocode."""
    segments = filter_eligible_segments(
        permits.segments(permits.parse_intervals(raw_permits)), min_segments
    )
    return midpoints(segments, street_index).filter(IS_GEOCODED)


def prune_street_index(raw_permits: DataFrame, street_index: DataFrame) -> DataFrame:
    """Filter the index to streets in a small batch of permits, to avoid shuffling the rest."""
    referenced_streets = permits.segments(
        permits.parse_intervals(raw_permits)
    ).selectExpr("explode(array(main_street, from_street, to_street)) AS street")
    return street_index.join(
        distinct_join_keys(referenced_streets, "street"), "street", "left_semi"
    )


def geocode_with_aliases(
    segments: DataFrame, street_index: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Geocode each ``segment`` string case-insensitively, accepting short names from ``aliases``.

    A segment is ``readable`` if exactly one word is BETWEEN and exactly one later word is AND.
    """

    def split_on_keyword(text_expr: str, keyword: str) -> Column:
        return evaluate_once(
            F.expr(f"split({text_expr}, '(?<![^ ]){keyword}(?![^ ])')")
        )

    part_exprs = {
        "main_street": "_halves[0]",
        "from_street": "_ends[0]",
        "to_street": "_ends[1]",
    }
    street_exprs = {
        name: f"if(readable, nullif(trim({expr}), ''), NULL)"
        for name, expr in part_exprs.items()
    }
    parsed_segments = materialize(
        segments.withColumn("_halves", split_on_keyword("upper(segment)", "BETWEEN"))
        .withColumn("_ends", split_on_keyword("get(_halves, 1)", "AND"))
        .selectExpr("*", "size(_halves) = 2 AND size(_ends) = 2 AS readable")
        .select("row_id", "segment_no", "readable", *named_exprs(**street_exprs))
    )
    alias_cols = ["main_piece", "cross_piece"]
    pairs = get_endpoint_street_pairs(parsed_segments).toDF(*alias_cols)
    alias_lookup = _build_street_alias_lookup(street_index, aliases)
    for alias_col, street_col in zip(alias_cols, STREET_PAIR_KEYS):
        pairs = skew_join(pairs, alias_lookup.toDF(alias_col, street_col), [alias_col])
    pairs = materialize(pairs)
    lowest_nodes = select_lowest_nodes(
        find_intersection_nodes(
            pairs.select(*STREET_PAIR_KEYS).distinct(), street_index
        )
    )
    candidates = skew_join(pairs, lowest_nodes, STREET_PAIR_KEYS).select(
        *alias_cols, "nodeid", "x", "y"
    )
    return join_endpoint_nodes(
        parsed_segments, select_lowest_nodes(candidates.toDF(*lowest_nodes.columns))
    )


def geocode_with_borough(
    segments: DataFrame, street_index: DataFrame, borough_index: ShapeIndex
) -> DataFrame:
    """Geocode segments, preferring the lowest node ID near the permit's borough at each endpoint.

    ``borough_index`` is keyed by ``borough``, normalised with `ascii_label`. Only geocoded segments
    are returned; ``moved`` flags those for which `midpoints` would select a different node.
    """
    segments = materialize(
        segments.withColumn("borough", ascii_label("borough")).select(
            "row_id", "segment_no", "borough", "main_street", "from_street", "to_street"
        )
    )
    candidates = materialize(
        find_intersection_nodes(get_endpoint_street_pairs(segments), street_index)
    )
    endpoint_cols = [
        f"{end}_{suffix}" for end in ("from", "to") for suffix in ("node", "x", "y")
    ]
    fallback_matches = (
        join_endpoint_nodes(segments, select_lowest_nodes(candidates))
        .filter(IS_GEOCODED)
        .selectExpr(
            *segments.columns, *(f"{name} AS any_{name}" for name in endpoint_cols)
        )
    )
    borough_nodes = select_lowest_nodes(borough_index.near(candidates), "borough")
    return (
        join_endpoint_nodes(fallback_matches, borough_nodes, ["borough"])
        .withColumns({name: coalesce(name, f"any_{name}") for name in endpoint_cols})
        .selectExpr(
            "row_id",
            "segment_no",
            "from_node",
            "to_node",
            *MIDPOINT_EXPRS,
            "from_node != any_from_node OR to_node != any_to_node AS moved",
        )
    )


def _build_street_alias_lookup(
    street_index: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Map each upper-case full or short name to its matching streets in the index."""
    full_names = street_index.selectExpr("upper(street) AS full", "street").distinct()
    short_names = aliases.selectExpr(
        "upper(full_stname) AS full", "upper(shortstreet) AS short"
    )
    return full_names.union(
        skew_join(short_names, full_names, ["full"]).select("short", "street")
    ).distinct()
