"""Data quality checks on the basemap and permit street names that explain geocoding failures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from geopanel.functions.columns import named_exprs
from geopanel.operators.components import with_components
from geopanel.operators.keyed import skew_join
from geopanel.operators.spelling import find_similar_texts
from geopanel.plans import geocoding, streets
from geopanel.plans.geocoding import STREET_PAIR_KEYS
from geopanel.session import materialize


def count_orphan_rows(
    stnames: DataFrame, nodes: DataFrame, names: DataFrame
) -> DataFrame:
    """Count the rows that the basemap joins would silently drop, by ``issue`` and ``value``."""
    positions = streets.get_node_positions(nodes)
    known_names = names.selectExpr("shortstreet", "true AS known").distinct()
    labels = materialize(
        skew_join(
            streets.get_node_labels(stnames), known_names, ["shortstreet"], "left"
        )
    )
    named_nodes = labels.filter("known").select("nodeid").distinct()
    issues = {
        "unknown_node": skew_join(labels, positions, ["nodeid"], "left_anti").select(
            "node_text"
        ),
        "unknown_name": labels.filter("known IS NULL").select("shortstreet"),
        "unnamed_node": positions.join(named_nodes, "nodeid", "left_anti").select(
            "nodeid"
        ),
        "no_position": positions.filter("x IS NULL OR y IS NULL").select("nodeid"),
    }
    issue_dfs = (
        df.toDF("value").selectExpr(f"'{issue}' AS issue", "string(value) AS value")
        for issue, df in issues.items()
    )
    all_issues = reduce(DataFrame.union, issue_dfs)
    return all_issues.groupBy("issue", "value").agg(*named_exprs(row_count="count(*)"))


def find_ambiguous_pairs(index: DataFrame, usual_names: int = 32) -> DataFrame:
    """Find street pairs that intersect at several nodes, and the max distance from the chosen node.

    A node with more than ``usual_names`` names generates candidate pairs only from names it shares
    with another such hot node. Its other pairs matter only if a regular node also generates them.
    """
    hot_nodes = (
        index.groupBy("nodeid")
        .count()
        .filter(f"count > {int(usual_names)}")
        .select("nodeid")
    )
    hot_node_names = skew_join(index, hot_nodes, ["nodeid"], "left_semi")
    shared_names = hot_node_names.groupBy("street").count().filter("count > 1")
    pruned_index = skew_join(index, hot_nodes, ["nodeid"], "left_anti").unionByName(
        skew_join(hot_node_names, shared_names, ["street"], "left_semi")
    )
    pair_keys = ["street_a", "street_b"]
    candidate_pairs = streets.generate_street_pairs(materialize(pruned_index)).filter(
        "street_a < street_b"
    )
    distinct_pairs = (
        candidate_pairs.select(*pair_keys).distinct().toDF(*STREET_PAIR_KEYS)
    )
    intersections = materialize(
        geocoding.find_intersection_nodes(distinct_pairs, index).toDF(
            *pair_keys, "nodeid", "x", "y"
        )
    )
    chosen_nodes = intersections.groupBy(*pair_keys).agg(
        *named_exprs(
            node_count="count(*)",
            chosen_node="min(nodeid)",
            chosen_x="min_by(x, nodeid)",
            chosen_y="min_by(y, nodeid)",
        )
    )
    return (
        skew_join(intersections, chosen_nodes.filter("node_count > 1"), pair_keys)
        .groupBy(*pair_keys, "node_count", "chosen_node")
        .agg(*named_exprs(spread_ft="max(hypot(x - chosen_x, y - chosen_y))"))
    )


def group_street_aliases(names: DataFrame) -> DataFrame:
    """Return each full name with the canonical name and size of its alias group.

    Names that share a short name are linked to the one that sorts first, rather than pairwise.
    """
    valid_names = names.filter("full_stname IS NOT NULL")
    with_short_name = valid_names.filter("trim(shortstreet) != ''")
    hubs = with_short_name.groupBy("shortstreet").agg(
        *named_exprs(hub="min(full_stname)")
    )
    edges = skew_join(with_short_name, hubs, ["shortstreet"]).select(
        "hub", "full_stname"
    )
    members = with_components(
        valid_names.select("full_stname").distinct(), "full_stname", edges
    )
    groups = members.groupBy("component").agg(
        *named_exprs(canonical_name="min(full_stname)", group_size="count(*)")
    )
    return skew_join(members, groups, ["component"]).drop("component")


def find_unmatched_street_pairs(segments: DataFrame, index: DataFrame) -> DataFrame:
    """Find street pairs at segment endpoints that match no intersection, with the ``reason``."""
    endpoints = segments.selectExpr(
        "row_id",
        "main_street",
        "explode(array(from_street, to_street)) AS cross_street",
    )
    pairs = materialize(
        endpoints.groupBy(*STREET_PAIR_KEYS).agg(
            *named_exprs(mentions="count(*)", permits="count(DISTINCT row_id)")
        )
    )
    matched = (
        geocoding.find_intersection_nodes(pairs.select(*STREET_PAIR_KEYS), index)
        .select(*STREET_PAIR_KEYS)
        .distinct()
    )
    unmatched = pairs.join(matched, STREET_PAIR_KEYS, "left_anti")
    known_names = _get_known_street_names(index).selectExpr("name", "true")
    for key in STREET_PAIR_KEYS:
        unmatched = skew_join(
            unmatched, known_names.toDF(key, f"{key}_known"), [key], "left"
        )
    reason = """CASE WHEN main_street_known AND cross_street_known THEN 'never_meet'
                     WHEN main_street_known THEN 'cross_unknown'
                     WHEN cross_street_known THEN 'main_unknown' ELSE 'both_unknown' END"""
    return unmatched.select(*pairs.columns, *named_exprs(reason=reason))


def suggest_street_names(segments: DataFrame, index: DataFrame) -> DataFrame:
    """Suggest the closest known name for each unknown one, by case-insensitive edit distance."""
    known_names = _get_known_street_names(index)
    name_counts = (
        segments.filter("parsed")
        .selectExpr("explode(array(main_street, from_street, to_street)) AS name")
        .filter("name != ''")
        .groupBy("name")
        .agg(*named_exprs(mentions="count(*)", text="upper(name)"))
    )
    unknown_names = materialize(name_counts.join(known_names, "name", "left_anti"))
    candidates = known_names.groupBy(*named_exprs(candidate="upper(name)")).agg(
        *named_exprs(suggestion="min(name)")
    )
    fuzzy_matches = find_similar_texts(
        unknown_names.select("text"), candidates.select("candidate")
    )
    best_matches = (
        skew_join(fuzzy_matches, candidates, ["candidate"])
        .groupBy("text")
        .agg(*named_exprs(best="min(struct(edits, suggestion))"))
    )
    return skew_join(unknown_names, best_matches, ["text"], "left").select(
        "name", "mentions", "best.suggestion", "best.edits"
    )


def _get_known_street_names(index: DataFrame) -> DataFrame:
    return index.filter("street IS NOT NULL").selectExpr("street AS name").distinct()
