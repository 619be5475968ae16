"""Build the panel: one row per block and day, with counts of nearby events.

`build_zone_panel`, `build_date_spine` and `add_nearby_counts` support any layer, not just tax blocks.
Counts stay sparse until the last step. Dates are generated per block to avoid a cross join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct, when

from geopanel.functions.clock import date_literal
from geopanel.functions.columns import array_literal, double_literal, named_exprs
from geopanel.operators.keyed import skew_join
from geopanel.operators.shape_index import ShapeIndex
from geopanel.plans import zones
from geopanel.plans.blocks import BLOCK
from geopanel.plans.permits import shooting_days
from geopanel.session import fan_out
from geopanel.study import Study

BLOCK_DAY_KEYS = [*BLOCK, "date"]
# Output location within the panel job's workspace.
RESULT_STORE = "results"
PANEL_TABLE = "points_by_block"


def build_zone_panel(
    layer: DataFrame,
    counted: Mapping[str, DataFrame],
    study: Study,
    *,
    keys: Sequence[str],
    kept: Sequence[str] = (),
    order: Sequence[str] = ("ord",),
    date: str = "date",
) -> DataFrame:
    """Build a zone-day panel for any layer, with ``keys``, ``date``, ``kept`` and count columns.

    ``counted`` maps each count column name to a DataFrame of points with ``x``, ``y`` and ``date``.
    Each count is the number of point-feature pairs within the study radius, or 0 if there are none.
    See `geopanel.plans.zones` for ``layer`` and ``order``.
    """
    output_cols = [*keys, date, *kept, *counted]
    if (
        not keys
        or not counted
        or len({name.lower() for name in output_cols}) < len(output_cols)
    ):
        raise ValueError(
            f"a panel needs keys, counts and a name of its own for each of {output_cols}"
        )
    # Use temporary column names to avoid collisions; the caller's names are restored at the end.
    temp_cols = [f"field_{i}" for i in range(len(keys) + len(kept))]
    key_cols = temp_cols[: len(keys)]
    attribute_cols = temp_cols[len(keys) :]
    features = layer.select(*keys, *kept, struct(*order), "geometry")
    features = features.toDF(*temp_cols, "ord", "geometry")

    point_sets = (
        df.selectExpr("x", "y", "date", f"{i} AS set")
        for i, df in enumerate(counted.values())
    )
    weights = {f"count_{i}": expr(f"int(set = {i})") for i in range(len(counted))}
    index = zones.feature_index(features, key_cols, study.radius)
    counts = compute_weighted_counts(
        index, reduce(DataFrame.union, point_sets), weights
    )
    return build_dense_panel(
        zones.get_zones(features, key_cols, attribute_cols), counts, study, key_cols
    ).toDF(*output_cols)


def build_date_spine(
    blocks: DataFrame, study: Study, keys: Sequence[str] = BLOCK, date: str = "date"
) -> DataFrame:
    """Repeat each row of ``blocks`` for every study day, adding ``date`` after the key columns."""
    date_exprs = {
        date: f"explode(sequence({date_literal(study.start)}, {date_literal(study.end)}))"
    }
    return fan_out(blocks).select(
        *keys, *named_exprs(**date_exprs), *_get_non_key_columns(blocks, keys, date)
    )


def compute_weighted_counts(
    feature_index: ShapeIndex, points: DataFrame, weights: Mapping[str, Column]
) -> DataFrame:
    """Sum each named weight over nearby point-feature pairs, per block and day.

    ``feature_index`` comes from `geopanel.plans.zones.feature_index`. Block-days with no pairs are
    omitted. Geometry is tested once per location, with its daily sums collected into an array that
    has at most one entry per study day, regardless of event volume.
    """
    weight_cols = [f"_weight_{i}" for i in range(len(weights))]
    locations = (
        points.select("x", "y", "date", *weights.values())
        .toDF("x", "y", "date", *weight_cols)
        .groupBy("x", "y", "date")
        .agg(*named_exprs(**{weight: f"sum({weight})" for weight in weight_cols}))
        .repartition("x", "y")
        .groupBy("x", "y")
        .agg(
            *named_exprs(
                _days=f"sort_array(collect_list(struct(date, {', '.join(weight_cols)})))"
            )
        )
    )
    sum_exprs = {
        name: f"sum({weight} * features)" for name, weight in zip(weights, weight_cols)
    }
    pairs = feature_index.near(locations).selectExpr(
        *feature_index.keys, "inline(_days)"
    )
    return pairs.groupBy(*zones.get_zone_keys(feature_index), "date").agg(
        *named_exprs(**sum_exprs)
    )


def count_activity(
    feature_index: ShapeIndex, permit_days: DataFrame, case_points: DataFrame
) -> DataFrame:
    """Count filming locations (``permits``) and complaints (``cases_311``) per active block-day."""
    weights = {
        "permits": expr("int(is_permit)"),
        "cases_311": expr("int(NOT is_permit)"),
    }
    return compute_weighted_counts(
        feature_index, _union_events(permit_days, case_points), weights
    )


def add_nearby_counts(
    spine: DataFrame,
    feature_index: ShapeIndex,
    points: DataFrame,
    count_specs: str | Mapping[str, Column],
    date: str = "date",
) -> DataFrame:
    """Add counts of nearby points to each block-day, leaving null where there are none.

    ``count_specs`` is either a column name for counting all points, or a mapping of column names to
    filter conditions that share one spatial join. Existing rows and columns are unchanged, so calls
    for different points can be chained in any order. ``spine`` must contain the zone keys of
    ``feature_index`` and the column named by ``date``.
    """
    count_specs = (
        {count_specs: lit(True)} if isinstance(count_specs, str) else count_specs
    )
    if conflicting_cols := sorted(set(count_specs) & set(spine.columns)):
        raise ValueError(f"the scaffold already has the columns {conflicting_cols}")
    weights = {name: when(condition, 1) for name, condition in count_specs.items()}
    counts = compute_weighted_counts(feature_index, points, weights).withColumnRenamed(
        "date", date
    )
    joined = spine.join(counts, [*zones.get_zone_keys(feature_index), date], "left")
    return joined.select(*spine.columns, *count_specs)


def build_dense_panel(
    blocks: DataFrame, counts: DataFrame, study: Study, keys: Sequence[str] = BLOCK
) -> DataFrame:
    """Expand sparse ``counts`` to the rows of `build_date_spine`, filling missing days with 0.

    Each block gets a sentinel row dated the day before the study window. Every row then generates
    the dates up to the block's next row. This avoids shuffling the zero-filled rows and leaves the
    panel partitioned by block, as most analyses require.
    """
    start = date_literal(study.start)
    day_after = date_literal(study.day_after)
    sentinel_date = date_literal(study.start - timedelta(days=1))
    date_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY date)"
    measures = {
        name: f"if(_step = 0, {name}, 0)" for name in _get_non_key_columns(counts, keys)
    }
    attributes = [f"_block.{name}" for name in _get_non_key_columns(blocks, keys)]
    sparse_rows = counts.filter(f"date >= {start} AND date < {day_after}").unionByName(
        blocks.selectExpr(*keys, f"{sentinel_date} AS date", "struct(*) AS _marker"),
        allowMissingColumns=True,
    )
    span_exprs = named_exprs(
        _block=f"first(_marker) {date_window}",
        _days=f"datediff(lead(date, 1, {day_after}) {date_window}, date)",
    )
    return (
        fan_out(sparse_rows, *keys)
        .select("*", *span_exprs)
        .filter("_block IS NOT NULL")
        .selectExpr("*", "explode(sequence(0, _days - 1)) AS _step")
        .select(
            *keys,
            *named_exprs(date="date_add(date, _step)"),
            *attributes,
            *named_exprs(**measures),
        )
        .filter(f"date >= {start}")
    )


def count_distinct_activity(
    block_index: ShapeIndex, sites: DataFrame, case_points: DataFrame, study: Study
) -> DataFrame:
    """Like `count_activity`, but count each permit or case only once per block and day.

    ``sites`` has one row per ``row_id`` and geocoded segment, and is read twice. ``case_points``
    must already be deduplicated by case.
    """
    nearby_blocks = block_index.near(sites.select("x", "y"))
    block_permits = skew_join(sites, nearby_blocks, ["x", "y"]).select(
        *BLOCK, "row_id", "start_time", "end_time"
    )
    permits = shooting_days(block_permits.distinct(), study).selectExpr(
        *BLOCK_DAY_KEYS, "1L AS p", "0L AS c"
    )
    cases = block_index.near(case_points.select("x", "y", "date")).selectExpr(
        *BLOCK_DAY_KEYS, "0L", "points"
    )
    sum_exprs = named_exprs(permits="sum(p)", cases_311="sum(c)")
    return permits.union(cases).groupBy(*BLOCK_DAY_KEYS).agg(*sum_exprs)


def compute_totals_by_radius(
    blocks: DataFrame,
    feature_index: ShapeIndex,
    permit_days: DataFrame,
    case_points: DataFrame,
    radii: Sequence[int],
    study: Study,
) -> DataFrame:
    """Compute district panel totals for several radii with one spatial join at the index radius."""
    if max(radii) > feature_index.radius:
        raise ValueError(
            f"the index reaches {feature_index.radius} feet, not {max(radii)}"
        )
    daily_exprs, radius_structs = {}, []
    for radius in radii:
        pair_count = (
            f"if(squared_distance <= {double_literal(radius**2)}, points * features, 0)"
        )
        permits_col = f"permits_{radius}"
        cases_col = f"cases_{radius}"
        daily_exprs[permits_col] = f"if(is_permit, {pair_count}, 0)"
        daily_exprs[cases_col] = f"if(is_permit, 0, {pair_count})"
        radius_structs.append(f"""struct(
            {radius} AS radius_ft, sum({permits_col}) AS permits, sum({cases_col}) AS cases_311,
            count_if({permits_col} > 0) AS filming_days,
            sum(if({permits_col} > 0, {cases_col}, 0)) AS filming_cases)""")
    block_totals = (
        feature_index.sums_near(
            _union_events(permit_days, case_points), BLOCK, ["date"], **daily_exprs
        )
        .groupBy(*BLOCK)
        .agg(*named_exprs(_totals=f"array({', '.join(radius_structs)})"))
        .selectExpr(*BLOCK, "inline(_totals)")
    )
    join_keys = [*BLOCK, "radius_ft"]
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in block_totals.columns
        if name not in join_keys
    }
    return (
        blocks.selectExpr("*", f"explode({array_literal(radii)}) AS radius_ft")
        .join(block_totals, join_keys, "left")
        .groupBy("radius_ft", "boro_cd")
        .agg(*named_exprs(block_days=f"count(*) * {study.days}", **sum_exprs))
    )


def count_borderline_pairs(
    blocks: DataFrame,
    feature_index: ShapeIndex,
    permit_days: DataFrame,
    case_points: DataFrame,
    num_sides: int = 64,
) -> DataFrame:
    """Count each district's point-feature pairs, and those that a polygonal buffer might miss.

    Desktop GIS tools approximate a circular buffer with an inscribed polygon. Their counts can be
    lower than the panel's by at most the ``borderline`` pairs, which lie in the gap between the two.
    """
    inradius_squared = double_literal(
        (feature_index.radius * math.cos(math.pi / num_sides)) ** 2
    )
    agg_exprs = named_exprs(
        pairs="sum(points * features)",
        borderline=f"sum(if(squared_distance > {inradius_squared}, points * features, 0))",
    )
    return (
        feature_index.near(_union_events(permit_days, case_points).drop("date"))
        .groupBy(*BLOCK, *named_exprs(measure="if(is_permit, 'permits', 'cases_311')"))
        .agg(*agg_exprs)
        .join(blocks, BLOCK)
        .groupBy("boro_cd", "measure")
        .agg(*named_exprs(pairs="sum(pairs)", borderline="sum(borderline)"))
    )


def _union_events(permit_days: DataFrame, case_points: DataFrame) -> DataFrame:
    """Union filming locations and complaints so that they share one spatial join."""
    permits = permit_days.selectExpr("x", "y", "date", "true AS is_permit")
    return permits.union(case_points.selectExpr("x", "y", "date", "false"))


def _get_non_key_columns(
    df: DataFrame, keys: Sequence[str], date: str = "date"
) -> list[str]:
    return [name for name in df.columns if name not in (*keys, date)]
