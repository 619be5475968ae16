"""Audits of the complaint and permit feeds: row count reconciliation and late-arriving data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from geopanel.functions.clock import seconds_between
from geopanel.functions.columns import evaluate_once, named_exprs
from geopanel.functions.parsing import wall_clock
from geopanel.operators.keyed import skew_join
from geopanel.operators.running import with_preceding, with_range_buckets
from geopanel.operators.shape_index import ShapeIndex
from geopanel.plans import cases, permits
from geopanel.plans.blocks import BLOCK
from geopanel.session import materialize
from geopanel.study import Study


def count_case_outcomes(
    feed: DataFrame, ground_index: ShapeIndex, blocks: DataFrame, study: Study
) -> DataFrame:
    """Count complaint rows by outcome: matched to one of ``blocks``, or the rejection reason."""
    checks = {
        **cases.build_study_filters(study),
        "bad_location": expr(cases.HAS_LOCATION),
    }
    outcomes = cases.add_typed_columns(feed).select(
        _first_failed_check(checks, lit("no_block")), *named_exprs(rows="1L")
    )
    # Move matched rows from 'no_block' to 'counted' with count deltas to avoid joining back.
    matched_deltas = _filter_points_near_blocks(
        cases.get_case_points(cases.filter_to_study(feed, study)), ground_index, blocks
    ).selectExpr("stack(2, 'counted', points, 'no_block', -points)")
    return _count_outcomes(outcomes.union(matched_deltas), "cases")


def count_permit_outcomes(
    feed: DataFrame,
    sites: DataFrame,
    ground_index: ShapeIndex,
    blocks: DataFrame,
    study: Study,
) -> DataFrame:
    """Count permit rows by outcome: matched to one of ``blocks``, or the rejection reason."""
    site_matches = skew_join(
        sites,
        _filter_points_near_blocks(sites, ground_index, blocks),
        ["x", "y"],
        "left",
    )
    permit_flags = site_matches.groupBy("row_id").agg(
        *named_exprs(
            has_days="bool_or(to_date(start_time) <= to_date(end_time))",
            has_block="count(points) > 0",
        )
    )
    row_checks = {
        **permits.study_tests(study),
        "no_text": expr("parkingheld IS NOT NULL"),
        "single_segment": expr(
            f"size(split(parkingheld, ',')) >= {int(study.min_segments)}"
        ),
    }
    site_checks = {
        "not_located": expr("has_days IS NOT NULL"),
        "no_days": expr("has_days"),
        "no_block": expr("has_block"),
    }
    row_counts = feed.groupBy("row_id", _first_failed_check(row_checks, lit(None))).agg(
        *named_exprs(rows="count(*)")
    )
    outcome = coalesce("fate", _first_failed_check(site_checks, lit("counted")))
    return _count_outcomes(
        row_counts.join(permit_flags, "row_id", "left").withColumn("fate", outcome),
        "permits",
    )


def measure_late_arrivals(feed: DataFrame) -> DataFrame:
    """Measure, per creation date, how far complaints lag the latest event time seen before them."""
    event_times = feed.select(
        "row_id", evaluate_once(wall_clock("created_date")).alias("created")
    )
    arrivals = materialize(event_times.filter("created IS NOT NULL").distinct())
    with_running_max = with_preceding(
        with_range_buckets(arrivals, "row_id"),
        [],
        ["row_id"],
        newest=("max", "created"),
    )
    delay_expr = f"greatest({seconds_between('created', 'newest')}, 0) AS delay"
    return (
        with_running_max.selectExpr("to_date(created) AS date", delay_expr)
        .groupBy("date")
        .agg(
            *named_exprs(
                cases="count(*)",
                late_1_hour="count_if(delay > 3600)",
                late_1_day="count_if(delay > 24 * 3600)",
                late_7_days="count_if(delay > 7 * 24 * 3600)",
                max_delay_seconds="bigint(floor(max(delay)))",
            )
        )
    )


def _first_failed_check(checks: Mapping[str, Column], otherwise: Column) -> Column:
    """Return the name of the first false or null check, or ``otherwise``, aliased as ``fate``."""
    for name, predicate in reversed(checks.items()):
        otherwise = when(predicate, otherwise).otherwise(name)
    return otherwise.alias("fate")


def _filter_points_near_blocks(
    points: DataFrame, ground_index: ShapeIndex, blocks: DataFrame
) -> DataFrame:
    matched_points = skew_join(
        ground_index.near(points.select("x", "y")), blocks, BLOCK, "left_semi"
    )
    return matched_points.select("x", "y", "points").distinct()


def _count_outcomes(outcomes: DataFrame, feed_name: str) -> DataFrame:
    counts = (
        outcomes.groupBy("fate")
        .agg(*named_exprs(row_count="sum(rows)"))
        .filter("row_count > 0")
    )
    return counts.selectExpr(f"'{feed_name}' AS feed", "*")
