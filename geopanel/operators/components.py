"""Connected components by iterative graph contraction.

In each iteration, every task merges its local edges and each node takes the leader with the lowest
random rank. Edges between different leaders form the next, smaller graph. Random ranking removes a
constant fraction of the nodes per iteration on any graph (Boegeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020), and merging whole range partitions of edges
removes most of them. The last iteration runs in a single task, once the remaining edges fit in one
local merge.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from geopanel.functions.columns import named_exprs
from geopanel.operators.keyed import skew_join
from geopanel.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_MERGE = 500_000


def with_components(
    df: DataFrame,
    node_col: str,
    edges: DataFrame,
    edges_per_merge: int = EDGES_PER_MERGE,
) -> DataFrame:
    """Add a ``component`` label shared by rows whose ``node_col`` values are connected.

    ``edges`` is undirected and has two non-null node columns. The label is an arbitrary member of
    the component; aggregate over the component to get a stable ID.
    """
    labels = _label_components(edges.toDF("a", "b"), edges_per_merge).toDF(
        node_col, "_leader"
    )
    labelled = skew_join(df, labels, [node_col], "left")
    return labelled.selectExpr(
        *df.columns, f"coalesce(_leader, {node_col}) AS component"
    )


def _label_components(
    edges: DataFrame, edges_per_merge: int, depth: int = 0
) -> DataFrame:
    """Return ``node`` and its component's ``leader`` for every node with an edge to another node."""
    edges = materialize(edges.where("a != b"))
    empty_labels = edges.limit(0).toDF("node", "leader")
    num_edges = edges.count()
    if not num_edges:
        return empty_labels

    ranks = named_exprs(rank_a=f"xxhash64(a, {depth})", rank_b=f"xxhash64(b, {depth})")
    merge = partial(_merge_locally, edges_per_merge)
    if num_edges <= edges_per_merge:
        return materialize(
            edges.coalesce(1)
            .select("*", *ranks)
            .mapInPandas(merge, empty_labels.schema)
        )
    leaders = materialize(
        edges.repartitionByRange("a", "b")
        .select("a", "b", *ranks)
        .mapInPandas(merge, empty_labels.schema)
        .groupBy("node")
        .agg(*named_exprs(leader=f"min_by(leader, xxhash64(leader, {depth}))"))
    )
    for endpoint in ("a", "b"):
        edges = skew_join(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    contracted = edges.where("leader_a != leader_b").selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    )
    roots = _label_components(contracted.distinct(), edges_per_merge, depth + 1).toDF(
        "leader", "top"
    )
    return skew_join(leaders, roots, ["leader"], "left").selectExpr(
        "node", "coalesce(top, leader) AS leader"
    )


def _merge_locally(
    at_once: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Map each node to its lowest-ranked connected node, within chunks of about ``at_once`` edges."""
    while chunk := list(_take_batches(batches, at_once)):
        edges = pd.concat(chunk)
        endpoints = np.concatenate([edges["a"], edges["b"]])
        rank_order = np.argsort(
            np.concatenate([edges["rank_a"], edges["rank_b"]]), kind="stable"
        )
        codes = np.empty(len(endpoints), dtype=np.int64)
        codes[rank_order], nodes = pd.factorize(endpoints[rank_order])

        leader = np.arange(len(nodes))
        a, b = codes.reshape(2, -1)
        while (a != b).any():
            np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
            while (leader[leader] != leader).any():
                leader = leader[leader]
            a, b = leader[a], leader[b]
        yield pd.DataFrame({"node": nodes, "leader": nodes[leader]})


def _take_batches(
    batches: Iterator[pd.DataFrame], num_rows: int
) -> Iterator[pd.DataFrame]:
    while num_rows > 0 and (batch := next(batches, None)) is not None:
        num_rows -= len(batch)
        yield batch
