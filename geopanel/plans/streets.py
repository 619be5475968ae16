"""The street basemap: full street names, their nodes and valid intersections.

Names are kept as one row per node and name, with a count of ``copies``, until an output needs a list.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, endswith, lit

from geopanel.functions.columns import evaluate_once, named_exprs
from geopanel.functions.parsing import finite_or_null, whole_number
from geopanel.operators.keyed import skew_join

# Name suffixes of basemap lines that are not streets. A node on such a line is not an intersection.
NON_STREET_KEYWORDS = ("BOUNDARY", "BNDY", "SHORELINE", "FOOTBRIDGE")

NAMES_PER_BAND = 500


def name_map(altnames: DataFrame) -> DataFrame:
    """Return the distinct pairs of a ``shortstreet``, such as ``W 12 ST``, and a ``full_stname``."""
    return altnames.selectExpr(
        "concat_ws(' ', pdir, sname, stype, sdir) AS shortstreet",
        "street AS full_stname",
    ).distinct()


def get_node_positions(nodes: DataFrame) -> DataFrame:
    """Return ``nodeid``, ``x`` and ``y``; missing or non-finite coordinates are null."""
    return nodes.select(
        "nodeid",
        finite_or_null("shape.x").alias("x"),
        finite_or_null("shape.y").alias("y"),
    )


def get_node_labels(stnames: DataFrame) -> DataFrame:
    """Return the node labels with their join keys: a numeric ``nodeid`` and ``shortstreet``."""
    return stnames.selectExpr(
        "nodeid AS node_text", "trim(stname) AS shortstreet"
    ).withColumn("nodeid", evaluate_once(whole_number("node_text")))


def count_names_per_node(stnames: DataFrame, names: DataFrame) -> DataFrame:
    """Count the ``copies`` of each full ``street`` name, including null, per ``nodeid``."""
    node_names = skew_join(
        get_node_labels(stnames).filter("nodeid IS NOT NULL"), names, ["shortstreet"]
    )
    return node_names.groupBy("nodeid", *named_exprs(street="full_stname")).agg(
        *named_exprs(copies="count(*)")
    )


def intersections(
    names: DataFrame,
    nodes: DataFrame,
    non_street_suffixes: Sequence[str] = NON_STREET_KEYWORDS,
) -> DataFrame:
    """Return ``nodeid``, ``x`` and ``y`` of nodes with several names, none with a non-street suffix.

    Duplicates, aliases and null names all count as names. Nodes without a position are kept.
    """
    suffix_checks = [endswith("street", lit(suffix)) for suffix in non_street_suffixes]
    name_counts = names.groupBy("nodeid").agg(
        F.sum("copies").alias("_names"),
        count_if(reduce(or_, suffix_checks, lit(False))).alias("_not_streets"),
    )
    intersection_ids = name_counts.filter("_names > 1 AND _not_streets = 0").select(
        "nodeid"
    )
    return get_node_positions(nodes).join(intersection_ids, "nodeid")


def collect_street_names(names: DataFrame, positions: DataFrame) -> DataFrame:
    """Return ``nodeid``, a sorted ``streets`` array, ``x`` and ``y`` for each given node with a name."""
    streets_expr = """flatten(transform(sort_array(collect_list(struct(street, copies))),
                                  name -> array_repeat(name.street, int(name.copies))))"""
    return (
        skew_join(names, positions, ["nodeid"])
        .groupBy("nodeid", "x", "y")
        .agg(*named_exprs(streets=streets_expr))
        .select("nodeid", "streets", "x", "y")
    )


def with_joined_names(name_lists: DataFrame) -> DataFrame:
    """Convert the ``streets`` array to a ``name_count`` and its non-null names joined by ``|``."""
    other_cols = [
        name for name in name_lists.columns if name not in ("nodeid", "streets")
    ]
    name_cols = named_exprs(
        name_count="bigint(size(streets))",
        streets="array_join(sort_array(streets), '|')",
    )
    return name_lists.select("nodeid", *name_cols, *other_cols)


def street_index(names: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build a compact lookup table of the street names at every intersection with a position.

    Columns are ``nodeid``, ``street``, ``copies``, ``x`` and ``y``. Streets intersect where they share
    a node, so it supports the same lookups as `generate_street_pairs` without quadratic growth.
    """
    located_nodes = intersections(names, nodes).filter(
        "x IS NOT NULL AND y IS NOT NULL"
    )
    return skew_join(names, located_nodes, ["nodeid"])


def build_index_from_name_lists(name_lists: DataFrame) -> DataFrame:
    """Build a `street_index` from intersections that have a ``streets`` array."""
    return (
        name_lists.filter("x IS NOT NULL AND y IS NOT NULL")
        .selectExpr("nodeid", "x", "y", "explode(streets) AS street")
        .groupBy("nodeid", "street", "x", "y")
        .agg(*named_exprs(copies="count(*)"))
    )


def generate_street_pairs(
    index: DataFrame, names_per_band: int = NAMES_PER_BAND
) -> DataFrame:
    """Generate the ordered pairs ``street_a``, ``street_b`` at each node, with a count of ``copies``.

    Only outputs that list the pairs themselves use this. To limit skew, a hot node's names are hashed
    into bands, and each pair of bands is a separate join key, which spreads its pairs across tasks.
    """
    band_counts = index.groupBy("nodeid").agg(
        *named_exprs(_bands=f"ceil(count(*) / {names_per_band})")
    )
    banded = skew_join(index, band_counts, ["nodeid"]).selectExpr(
        "*",
        "pmod(xxhash64(street), _bands) AS _own",
        "explode(sequence(0, _bands - 1)) AS _other",
    )
    left = banded.selectExpr(
        "nodeid",
        "_own AS _a",
        "_other AS _b",
        "street AS street_a",
        "copies AS _firsts",
        "x",
        "y",
    )
    right = banded.selectExpr(
        "nodeid",
        "_other AS _a",
        "_own AS _b",
        "street AS street_b",
        "copies AS _seconds",
    )
    copies = "_firsts * (_seconds - int(street_a <=> street_b)) AS copies"
    return (
        left.join(right.hint("merge"), ["nodeid", "_a", "_b"])
        .selectExpr("street_a", "street_b", "nodeid", "x", "y", copies)
        .filter("copies > 0")
    )
