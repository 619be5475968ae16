"""Cluster blocks by their distribution of complaint types using k-means."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import ArrayType

from geopanel.functions.columns import named_exprs, stable_sum
from geopanel.operators.keyed import skew_join
from geopanel.operators.running import partition_by_range, with_preceding
from geopanel.operators.shape_index import ShapeIndex
from geopanel.plans.blocks import BLOCK
from geopanel.plans.cases import deduplicate_cases
from geopanel.session import materialize, run_concurrently
from geopanel.sources.store import Store

_SHARES_PER_TASK = 200_000


def compute_complaint_shares(
    block_index: ShapeIndex, case_points: DataFrame, min_cases: int = 20
) -> DataFrame:
    """Compute each complaint type's ``share`` for blocks with at least ``min_cases`` distinct cases nearby."""
    distinct_cases = deduplicate_cases(case_points, "x", "y", "complaint_type").drop(
        "row_id"
    )
    counts = materialize(
        block_index.near(distinct_cases)
        .groupBy(*BLOCK, "complaint_type")
        .agg(*named_exprs(n="sum(points)"))
    )
    eligible_blocks = (
        counts.groupBy(*BLOCK)
        .agg(*named_exprs(cases="sum(n)"))
        .filter(f"cases >= {int(min_cases)}")
    )
    return (
        skew_join(counts, eligible_blocks, BLOCK)
        .selectExpr("*", "n / cases AS share")
        .drop("n")
    )


def profile_blocks(
    shares: DataFrame, store: Store, num_clusters: int = 4, num_starts: int = 3
) -> DataFrame:
    """Assign each block a cluster (``profile``) and compute its ``distance`` to the centroid.

    Keeps the best of several seeded runs and saves its centroids as the table ``mean_mixes``.
    Feature vectors are sparse, with one dimension per complaint type.
    """
    shares = materialize(shares)
    profiles = materialize(_cluster(shares, num_clusters, num_starts))
    members = skew_join(shares, profiles, BLOCK)
    sums = members.groupBy("profile", "complaint_type").agg(
        *named_exprs(total=stable_sum("share"))
    )
    centroids = skew_join(
        sums, profiles.groupBy("profile").count(), ["profile"]
    ).selectExpr("profile", "complaint_type", "total / count AS mean_share")
    store.commit(replace={"mean_mixes": centroids})

    # Absent types add their squared mean, so take the centroid's squared norm and correct for the rest.
    centroids = store.read("mean_mixes")
    squared_norms = centroids.groupBy("profile").agg(
        *named_exprs(norm=stable_sum("mean_share * mean_share"))
    )
    corrections = (
        skew_join(members, centroids, ["profile", "complaint_type"])
        .groupBy(*BLOCK, "cases", "profile")
        .agg(*named_exprs(correction=stable_sum("share * (share - 2 * mean_share)")))
    )
    return skew_join(corrections, squared_norms, ["profile"]).selectExpr(
        *BLOCK, "cases", "profile", "sqrt(greatest(norm + correction, 0)) AS distance"
    )


def _cluster(shares: DataFrame, num_clusters: int, num_starts: int) -> DataFrame:
    num_shares = shares.count()
    if not num_shares:
        return shares.selectExpr(*BLOCK, "0 AS profile")
    types = partition_by_range(
        shares.select("complaint_type").distinct(), "complaint_type"
    )
    type_indices = with_preceding(types, [], ["complaint_type"], slot=("sum", "1"))
    # Parsing JSON is the only way to build a sparse vector without leaving the JVM.
    fields = (
        f"0 AS type, {types.count()} AS size, mix.slot AS indices, mix.share AS values"
    )
    sparse_vector = from_json(
        expr(f"to_json(array(struct({fields})))"), ArrayType(VectorUDT())
    )[0]
    # K-means initialization samples rows by position, so partitioning and order must be deterministic.
    vectors = materialize(
        skew_join(shares, type_indices, ["complaint_type"])
        .repartition(-(-num_shares // _SHARES_PER_TASK), *BLOCK)
        .groupBy(*BLOCK)
        .agg(*named_exprs(mix="sort_array(collect_list(struct(slot, share)))"))
        .sortWithinPartitions(*BLOCK)
        .select(*BLOCK, sparse_vector.alias("features"))
    )
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-4, predictionCol="profile"
        )
        for seed in range(num_starts)
    ]
    models = run_concurrently(
        shares.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    # Runs that converge to the same clusters differ in cost only by rounding error; take the first.
    costs = [model.summary.trainingCost for model in models]
    best_model = next(
        model for model, cost in zip(models, costs) if cost <= min(costs) * (1 + 1e-9)
    )
    return best_model.transform(vectors).select(*BLOCK, "profile")
