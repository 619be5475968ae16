"""Individual shoots and nearby complaints, matched by exact time and distance instead of by block.

Both feeds are skewed: a busy intersection or a studio street can account for a large share of rows.
Counts therefore come from running totals over time rather than from permit-complaint pairs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from geopanel.functions.clock import (
    EPOCH,
    date_literal,
    date_range,
    seconds_between,
    whole_seconds_between,
)
from geopanel.functions.columns import double_literal, named_exprs
from geopanel.functions.geometry import EDGE, squared_distance
from geopanel.operators.footprint import disc_union_area
from geopanel.operators.keyed import skew_join, salted_join
from geopanel.operators.proximity import (
    SQUARED_EDGE_DISTANCE,
    SITE,
    SQUARED_DISTANCE_TO_SITE,
    as_sites,
    join_within_radius,
    find_segment_candidates,
    explode_shape_edges,
)
from geopanel.operators.running import partition_by_range, with_preceding
from geopanel.operators.shape_index import ShapeIndex
from geopanel.plans.blocks import BLOCK
from geopanel.plans.cases import deduplicate_cases
from geopanel.plans.permits import shooting_days
from geopanel.session import materialize, run_concurrently
from geopanel.study import Study

WEEK = timedelta(days=7)
MAX_PLAUSIBLE_LINE_LENGTH = 2000.0


def count_cases_in_periods(
    periods: DataFrame, case_points: DataFrame, radius: float
) -> DataFrame:
    """Count the distinct cases near any site of each period, from its start to its end inclusive.

    ``periods``, which is read twice, has a row per site with ``x``, ``y``, ``since`` and ``until``;
    its other columns form the period key. The result adds ``cases`` and ``first_case_time`` to that
    key. Periods with no nearby case on any of their days are omitted.

    Cases near the same set of sites form a ``zone``; the size of that set is bounded by the number
    of street segments within the radius. Running counts are computed once per zone and day, and a
    period's count is the difference between the values at its two bounds.
    """
    keys = [
        name for name in periods.columns if name not in ("x", "y", "since", "until")
    ]
    dates_expr = f"explode({date_range('to_date(since)', 'to_date(until)')}) AS date"
    period_days = periods.filter("since <= until").selectExpr("*", dates_expr)
    case_keys = ["row_id", "date", "created_time"]
    zone_keys = ["zone", "date"]
    site_days = as_sites(period_days, "date")
    counts_by_time = materialize(
        join_within_radius(
            case_points.select(*case_keys, "x", "y"), site_days, radius, on=["date"]
        )
        .groupBy(*case_keys)
        .agg(
            *named_exprs(
                zone="sort_array(collect_set(struct(site_x AS x, site_y AS y)))"
            )
        )
        .groupBy(*zone_keys, "created_time")
        .count()
    )
    zone_sites = (
        counts_by_time.select(*zone_keys).distinct().selectExpr("*", "inline(zone)")
    )
    period_zones = skew_join(period_days, zone_sites, ["x", "y", "date"])
    bounds = period_zones.select(*keys, "since", "until", *zone_keys).distinct()
    # Scan in descending time order. Ties sort as end, cases, start, so both bounds are inclusive.
    timeline = bounds.selectExpr(
        "*", "stack(2, until, -1, since, 1) AS (time, sign)"
    ).unionByName(
        counts_by_time.selectExpr("*", "created_time AS time", "0 AS sign"),
        allowMissingColumns=True,
    )
    window = "OVER (PARTITION BY date, zone ORDER BY time DESC, sign ROWS UNBOUNDED PRECEDING)"
    running_cols = named_exprs(
        later=f"coalesce(sum(count) {window}, 0)", next=f"min(created_time) {window}"
    )
    totals = named_exprs(
        cases="sum(sign * later)", first_case_time="min(if(next <= until, next, NULL))"
    )
    return (
        timeline.select(*keys, "until", "sign", *running_cols)
        .filter("sign != 0")
        .groupBy(*keys)
        .agg(*totals)
    )


def count_cases_during_permits(
    located_segments: DataFrame, case_points: DataFrame, study: Study
) -> DataFrame:
    """Count complaints near each permit while it was active and in the same hours a week earlier.

    ``located_segments``, which is read several times, has one row per segment. Its columns other
    than ``segment_no``, ``x`` and ``y`` describe the permit and are preserved. ``week_before`` is
    null if the comparison period starts before the study window.
    """
    has_prior_week = f"to_date(start_time) >= {date_literal(study.start + WEEK)}"
    periods = located_segments.selectExpr(
        "*", f"explode(if({has_prior_week}, array(0, {WEEK.days}), array(0))) AS back"
    ).selectExpr(
        "row_id",
        "back",
        "x",
        "y",
        "start_time - make_dt_interval(back) AS since",
        "end_time - make_dt_interval(back) AS until",
    )
    counts = (
        count_cases_in_periods(periods, case_points, study.radius)
        .groupBy("row_id")
        .agg(
            *named_exprs(
                now="sum(if(back = 0, cases, 0))",
                earlier="sum(if(back > 0, cases, 0))",
                first_case_time="min(if(back = 0, first_case_time, NULL))",
            )
        )
    )
    permit_cols = [
        name
        for name in located_segments.columns
        if name not in ("segment_no", "x", "y")
    ]
    shoots = located_segments.groupBy(*permit_cols).agg(
        *named_exprs(located_segments="count(DISTINCT segment_no)")
    )
    return shoots.join(counts, "row_id", "left").selectExpr(
        *shoots.columns,
        "coalesce(now, 0) AS cases",
        "first_case_time",
        f"if({has_prior_week}, coalesce(earlier, 0), NULL) AS week_before",
    )


def aggregate_category_impact(shoots: DataFrame) -> DataFrame:
    """Roll up `count_cases_during_permits` by category, with a grand total row even for empty input."""
    category_rollup = (
        shoots.filter("week_before IS NOT NULL")
        .rollup("category", "subcategoryname")
        .agg(
            *named_exprs(
                level="decode(grouping_id(), 0, 'subcategory', 1, 'category', 'all')",
                permits="count(*)",
                permits_with_cases="count_if(cases > 0)",
                cases="sum(cases)",
                week_before="sum(week_before)",
            )
        )
    )
    grand_total_row = shoots.sparkSession.sql("SELECT 'all' AS level")
    keys = ["level", "category", "subcategoryname"]
    sums = {
        name: f"coalesce(sum({name}), 0)"
        for name in category_rollup.columns
        if name not in keys
    }
    return (
        category_rollup.unionByName(grand_total_row, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*named_exprs(**sums))
        .selectExpr("*", "try_divide(cases, week_before) AS lift")
    )


def match_complaints_to_active_permits(
    days: DataFrame, case_points: DataFrame, radius: float
) -> DataFrame:
    """Return each distinct pair of a permit and a complaint created nearby while it was active."""
    permits = days.withColumnRenamed("row_id", "permit_row_id")
    site_days = as_sites(permits, "permit_row_id", "start_time", "end_time", "date")
    return (
        join_within_radius(case_points, site_days, radius, on=["date"])
        .filter("created_time BETWEEN start_time AND end_time")
        .groupBy(
            "permit_row_id",
            *named_exprs(case_row_id="row_id"),
            "created_time",
            "complaint_type",
        )
        .agg(*named_exprs(distance_ft=f"sqrt(min({SQUARED_DISTANCE_TO_SITE}))"))
    )


def find_latest_prior_shoot(
    case_points: DataFrame, sites: DataFrame, radius: float
) -> DataFrame:
    """Find the most recently started nearby permit for each complaint, using an as-of join per site.

    Each location is matched to its sites once. The site timelines are then range-partitioned into
    equal row counts, so even complaints with the same location and timestamp spread across tasks.
    """
    cases = materialize(deduplicate_cases(case_points, "x", "y", "created_time"))
    nearby_sites = join_within_radius(
        cases.select("x", "y").distinct(), as_sites(sites), radius
    )
    case_sites = materialize(
        salted_join(cases, nearby_sites, ["x", "y"], "row_id", "left").drop("x", "y")
    )
    start_events = sites.groupBy(
        *named_exprs(site_x="x", site_y="y", time="start_time")
    ).agg(
        *named_exprs(is_case="false", shoot="max(struct(start_time, row_id, end_time))")
    )
    timeline = (
        case_sites.filter("site_x IS NOT NULL")
        .selectExpr("row_id", *SITE, "created_time AS time", "true AS is_case")
        .unionByName(start_events, allowMissingColumns=True)
    )
    partitioned = partition_by_range(timeline, *SITE, "time", "is_case", "row_id")
    with_latest_shoot = with_preceding(
        partitioned, SITE, ["time", "is_case"], latest=("max", "shoot")
    )
    return (
        with_latest_shoot.filter("is_case")
        .select("row_id", "time", "latest")
        .union(
            case_sites.filter("site_x IS NULL").selectExpr(
                "row_id", "created_time", "NULL"
            )
        )
        .groupBy("row_id", "time")
        .agg(*named_exprs(shoot="max(latest)"))
        .selectExpr(
            "row_id",
            "shoot.row_id AS permit_row_id",
            f"{whole_seconds_between('shoot.start_time', 'time')} AS seconds_since_start",
            "time <= shoot.end_time AS active",
        )
    )


def compute_distance_decay(
    days: DataFrame,
    case_points: DataFrame,
    study: Study,
    band_ft: int = 100,
    num_bands: int = 10,
) -> DataFrame:
    """Count complaints by distance from a filming location, on the filming day and a week earlier."""
    sites = (
        as_sites(days.filter(f"date >= {date_literal(study.start + WEEK)}"), "date")
        .selectExpr("*", f"explode(array(0, {WEEK.days})) AS back")
        .selectExpr(*SITE, "back", "date_sub(date, back) AS date")
    )
    location_counts = (
        deduplicate_cases(case_points, "x", "y", "date")
        .groupBy("x", "y", "date")
        .count()
    )
    pairs = join_within_radius(
        location_counts, sites, band_ft * num_bands, on=["date"]
    ).selectExpr(
        f"floor(sqrt({SQUARED_DISTANCE_TO_SITE}) / {band_ft}) AS band", "back", "count"
    )
    all_bands = days.sparkSession.range(0, num_bands, 1, 1).selectExpr("id", "0", "0L")
    totals = named_exprs(
        same_day="sum(if(back = 0, count, 0))",
        week_before="sum(if(back > 0, count, 0))",
    )
    return (
        pairs.filter(f"band < {num_bands}")
        .union(all_bands)
        .groupBy(*named_exprs(band_from_ft=f"int(band * {band_ft})"))
        .agg(*totals)
        .selectExpr("*", "try_divide(same_day, week_before) AS ratio")
    )


def compute_peak_holds(located_segments: DataFrame) -> DataFrame:
    """Compute the permit count, peak concurrent holds and hold duration for each street stretch."""
    endpoint_keys = ["node_low", "node_high"]
    holds = located_segments.filter("start_time < end_time").selectExpr(
        "least(from_node, to_node) AS node_low",
        "greatest(from_node, to_node) AS node_high",
        "row_id",
        "start_time",
        "end_time",
    )
    events = materialize(
        holds.distinct()
        .selectExpr(
            *endpoint_keys, "stack(2, start_time, 1, end_time, -1) AS (time, step)"
        )
        .groupBy(*endpoint_keys, "time")
        .agg(
            *named_exprs(
                change="sum(step)", starts="count_if(step > 0)", bucket="to_date(time)"
            )
        )
    )

    def build_duration_expr(min_holds: int) -> str:
        """Build SQL for seconds with at least ``min_holds`` holds: interval ends minus their starts."""
        crossing = f"(int(before >= {min_holds}) - int(after >= {min_holds}))"
        return f"bigint(floor(sum({crossing} * {seconds_between(EPOCH, 'time')})))"

    return (
        with_preceding(events, endpoint_keys, ["time"], before=("sum", "change"))
        .selectExpr("*", "before + change AS after")
        .groupBy(*endpoint_keys)
        .agg(
            *named_exprs(
                holds="sum(starts)",
                peak_holds="max(after)",
                peak_time="min_by(time, struct(-after, time))",
                held_seconds=build_duration_expr(1),
                shared_seconds=build_duration_expr(2),
            )
        )
    )


def compute_line_exposure(
    located_segments: DataFrame,
    shapes: DataFrame,
    study: Study,
    max_length: float = MAX_PLAUSIBLE_LINE_LENGTH,
) -> DataFrame:
    """Count nearby held lines per block and day, and the subset whose midpoint is also nearby.

    Lines longer than ``max_length`` connect incorrectly geocoded intersections and are excluded.
    """
    spark = located_segments.sparkSession
    line_keys = ["from_node", "to_node"]
    endpoint_cols = named_exprs(x1="from_x", y1="from_y", x2="to_x", y2="to_y")
    valid_segments = located_segments.select(
        *line_keys, *endpoint_cols, "x", "y", "start_time", "end_time"
    ).filter(f"{squared_distance(*EDGE)} <= {double_literal(max_length**2)}")
    held_segments, shapes = run_concurrently(
        spark, lambda: materialize(valid_segments), lambda: materialize(shapes)
    )
    lines = held_segments.select(*line_keys, "x1", "y1", "x2", "y2").distinct()
    candidates, shape_index = run_concurrently(
        spark,
        lambda: find_segment_candidates(
            lines, explode_shape_edges(shapes, *BLOCK), study.radius
        ),
        lambda: ShapeIndex(shapes, BLOCK, study.radius),
    )
    boundary_matches = candidates.filter(
        f"{SQUARED_EDGE_DISTANCE} <= {double_literal(study.radius**2)}"
    ).selectExpr(*line_keys, "other_boro", "other_block", "false")
    # A line deep inside a block is far from the boundary, but still matches by its midpoint.
    midpoint_matches = shape_index.near(
        held_segments.select(*line_keys, "x", "y")
    ).selectExpr(*line_keys, *BLOCK, "true AS mid")
    exposed_blocks = (
        midpoint_matches.union(boundary_matches)
        .groupBy(*line_keys, *BLOCK)
        .agg(*named_exprs(mid="bool_or(mid)"))
    )
    daily_counts = (
        shooting_days(held_segments, study).groupBy(*line_keys, "date").count()
    )
    return (
        daily_counts.join(exposed_blocks, line_keys)
        .groupBy(*BLOCK, "date")
        .agg(*named_exprs(segments="sum(count)", by_midpoint="sum(if(mid, count, 0))"))
    )


def compute_daily_footprints(days: DataFrame, radius: float) -> DataFrame:
    """Compute the daily count of distinct ``sites`` and the area within the radius of any of them."""
    sites = days.select("date", "x", "y").distinct()
    areas = disc_union_area(sites, ["date"], radius).toDF("date", "area_sqft")
    return sites.groupBy("date").agg(*named_exprs(sites="count(*)")).join(areas, "date")
