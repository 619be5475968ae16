"""Test analyses against hand-calculated results on small inputs."""

import math
from datetime import date, datetime, timedelta

from geopanel.operators.running import with_preceding
from geopanel.plans import lift, neighbourhood, shoots, trends
from geopanel.queries import panels
from tests.support import assert_same_rows, create_df

PERIOD_SCHEMA = "start_time timestamp_ntz, end_time timestamp_ntz"


def make_panel(spark, *block_series):
    """Build a daily panel for blocks 0, 1, ... in a single district.

    Each block is given as a (permits, cases) pair of strings, with one digit per daily count.
    """
    rows = [
        (1, block, date(2023, 8, 1) + timedelta(day), 101, int(permits), int(cases))
        for block, series in enumerate(block_series)
        for day, (permits, cases) in enumerate(zip(*series, strict=True))
    ]
    return create_df(
        spark,
        rows,
        "boro int, block long, date date, boro_cd long, permits long, cases_311 long",
    )


def make_linear_adjacency(spark, num_blocks):
    pairs = [
        (1, a, 1, b)
        for a in range(num_blocks)
        for b in (a - 1, a + 1)
        if 0 <= b < num_blocks
    ]
    return create_df(
        spark, pairs, "boro int, block long, neighbour_boro int, neighbour_block long"
    )


def test_fixed_effects_match_difference_in_differences(spark):
    # Cases rise by 6 in the treated block and by 1 and 3 in the controls, so the effect is 4. The
    # control scores are 1/6 and -1/6, and the demeaned treatment has a sum of squares of 1/3.
    panel_df = make_panel(spark, ("01", "17"), ("00", "23"), ("00", "58"))
    assert_same_rows(
        lift.estimate_fixed_effects(panel_df), [(1, 3, 1, 4.0, math.sqrt(2) / 6 * 3)]
    )


def test_hotspot_scores_with_linear_adjacency(spark):
    # The values 2, 2, 2, 0, 0, 0 have a mean of 1 and a standard deviation of 1.
    panel_df = make_panel(spark, *[("01", "13")] * 3, *[("01", "11")] * 3)
    end_score = 2 / math.sqrt(8 / 5)
    middle_score = 1 / math.sqrt(9 / 5)
    expected = [
        (2, end_score, "none"),
        (3, 3 * middle_score, "hot"),
        (3, middle_score, "none"),
    ]
    expected += [
        (3, -middle_score, "none"),
        (3, -3 * middle_score, "cold"),
        (2, -end_score, "none"),
    ]
    actual_df = neighbourhood.compute_hotspot_scores(
        lift.compute_block_lift(panel_df), make_linear_adjacency(spark, 6)
    )
    assert_same_rows(
        actual_df, [(1, block, *row) for block, row in enumerate(expected)]
    )


def test_spillover_decays_with_distance(spark):
    panel_df = make_panel(spark, ("10", "62"), ("00", "31"), ("00", "11"))
    assert_same_rows(
        neighbourhood.compute_spillover(panel_df, make_linear_adjacency(spark, 3)),
        [
            (1, 0, 1, 6, 2.0, 3.0),
            (1, 1, 1, 3, 2.0, 1.5),
            (1, 2, 1, 1, 1.0, 1.0),
            (1, 6, 3, 4, 5.0, 0.8),
        ],
    )


def test_lift_by_spell_separates_first_and_second_spells(spark):
    actual_df = lift.compute_lift_by_spell(make_panel(spark, ("11010", "35163")))
    assert_same_rows(
        actual_df,
        [(1, 0, 2, 4, 4.0, 1.0), (1, 1, 2, 8, 4.0, 2.0), (1, 2, 1, 6, 2.0, 3.0)],
    )


def test_placebo_lift_uses_only_untreated_days_within_window(spark):
    # The baseline is 2. Of the dates two days before or after filming, only the first qualifies.
    actual_df = trends.compute_placebo_lift(
        make_panel(spark, ("00101", "12537")), shifts=(-2, 0, 2)
    )
    assert_same_rows(actual_df, [(1, -2, 1, 1, 2.0, 0.5), (1, 0, 2, 12, 4.0, 3.0)])


def test_only_case_at_exact_radius_is_borderline(spark, folder_of):
    assert_same_rows(
        panels.borderline_matches(spark, folder_of("tiny")),
        [
            (101, "permits", 7, 0),
            (101, "cases_311", 7, 1),
            (201, "cases_311", 2, 0),
            (301, "cases_311", 2, 0),
        ],
    )


def at(hour):
    return datetime(2023, 8, 1, hour)


def test_adjacent_hold_intervals_do_not_overlap(spark):
    holds = [
        (1, 5, 6, 8, 12),
        (1, 6, 5, 8, 12),
        (2, 6, 5, 10, 14),
        (3, 5, 6, 14, 15),
        (4, 5, 6, 9, 9),
    ]
    holds_df = create_df(
        spark,
        [(*hold[:3], *map(at, hold[3:])) for hold in holds],
        f"row_id long, from_node long, to_node long, {PERIOD_SCHEMA}",
    )
    assert_same_rows(
        shoots.compute_peak_holds(holds_df), [(5, 6, 3, 2, at(10), 7 * 3600, 2 * 3600)]
    )


def test_cases_with_same_location_and_timestamp_are_split_across_buckets(
    spark, monkeypatch
):
    bucket_counts = []

    def spy_with_preceding(df, *args, **aggregates):
        bucket_counts.extend(df.groupBy("site_x", "bucket").count().collect())
        return with_preceding(df, *args, **aggregates)

    monkeypatch.setattr(shoots, "with_preceding", spy_with_preceding)
    case_rows = [(n, 10.0, 0.0, at(12 if n else 7)) for n in range(4000)]
    cases_df = create_df(
        spark, case_rows, "row_id long, x double, y double, created_time timestamp_ntz"
    )
    site_rows = [
        (1, 0.0, 0.0, at(8), at(20)),
        (2, 0.0, 0.0, at(9), at(10)),
        (3, 0.0, 0.0, at(13), at(14)),
    ]
    sites_df = create_df(
        spark, site_rows, f"row_id long, x double, y double, {PERIOD_SCHEMA}"
    )
    expected = [
        (0, None, None, None),
        *((n, 2, 3 * 3600, False) for n in range(1, 4000)),
    ]
    assert_same_rows(shoots.find_latest_prior_shoot(cases_df, sites_df, 200), expected)
    assert max(row["count"] for row in bucket_counts) < 1000
