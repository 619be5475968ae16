"""Test queries that have no SQL definition against exact results, within their tolerances."""

import math
from collections import Counter

import numpy as np
import pytest

from geopanel.queries import complaints, effects, shoots, streets
from tests.support import assert_same_rows, edit_distance, to_sorted_tuples


@pytest.fixture(params=["awkward", "sf0.01"])
def sample(request, spark, folder_of, sql_on):
    """Return a function that runs a Spark query and exact reference SQL on the same dataset."""

    def run_queries(query, sql, *dependencies):
        result_df = query(spark, folder_of(request.param))
        return to_sorted_tuples(result_df), to_sorted_tuples(
            sql_on(request.param).query(sql, *dependencies)
        )

    return run_queries


def test_approx_block_counts_are_between_inner_and_outer_radius_counts(sample):
    actual, bounds = sample(
        complaints.approx_block_case_counts,
        """SELECT boro, block, count(*) FILTER (distance <= 175), count(*) FILTER (distance <= 225)
           FROM map_features
           LEFT JOIN (FROM case_points JOIN shape_distances USING (x, y)) USING (shape)
           WHERE boro IS NOT NULL AND block IS NOT NULL GROUP BY ALL""",
        "case_points",
        "shape_distances",
    )
    assert [row[:2] for row in actual] == [row[:2] for row in bounds]
    assert all(
        lower <= row[2] <= upper for row, (_, _, lower, upper) in zip(actual, bounds)
    )


def test_approx_distinct_locations_are_within_tolerance(sample):
    actual, expected = sample(
        complaints.approx_distinct_locations,
        """SELECT agency, date_trunc('month', date)::date AS month, count(*), count(DISTINCT (x, y))
           FROM case_points GROUP BY CUBE (agency, month)""",
        "case_points",
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_frequent_locations_match_exact_counts(sample):
    actual, expected = sample(
        complaints.frequent_complaint_locations,
        """SELECT x, y, count(*) AS n, (sum(n) OVER ())::bigint AS total
           FROM case_points GROUP BY x, y QUALIFY n >= 0.0015 * total""",
        "case_points",
    )
    assert actual and actual == expected


def test_approx_closure_quantiles_are_within_rank_tolerance(sample):
    actual, expected = sample(
        complaints.approx_closure_quantiles,
        """SELECT complaint_type, near,
                  list((epoch_us(closed_time) - epoch_us(created_time)) / 3.6e9)
           FROM (SELECT *, EXISTS (FROM shooting_day_locations AS s WHERE s.date = c.date
                                   AND (s.x - c.x) ** 2 + (s.y - c.y) ** 2 <= 40000) AS near
                 FROM feed_cases AS c WHERE lost IS NULL AND closed_time >= created_time)
           GROUP BY ALL""",
        "feed_cases",
        "shooting_day_locations",
    )
    assert [row[:3] for row in actual] == [
        (complaint_type, near, len(hours)) for complaint_type, near, hours in expected
    ]
    for row, (_, _, hours) in zip(actual, expected):
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            diffs = np.array(hours) - estimate
            assert np.abs(diffs).min() < 1e-9
            assert (diffs < -1e-9).mean() <= quantile + 0.005 and (
                diffs < 1e-9
            ).mean() >= quantile - 0.005


def test_footprint_area_matches_numerical_integration(sample):
    actual, daily_sites = sample(
        shoots.filming_footprint_area,
        "SELECT date, list(DISTINCT [x, y]) FROM shooting_day_locations GROUP BY ALL",
        "shooting_day_locations",
    )
    # Sample each disc evenly with a Vogel spiral, weighting each point by 1 / (discs covering it).
    indices = np.arange(1500) + 0.5
    offsets = (
        200
        * np.sqrt(indices / len(indices))
        * np.exp(1j * indices * math.pi * (3 - math.sqrt(5)))
    )
    assert [row[:2] for row in actual] == [
        (day, len(sites)) for day, sites in daily_sites
    ]
    for (_, _, area), (_, sites) in zip(actual, daily_sites):
        centres = np.array(sites) @ [1, 1j]
        overlap_counts = (
            np.abs((centres[:, None] + offsets)[..., None] - centres) <= 200
        ).sum(axis=2)
        assert area == pytest.approx(
            (1 / overlap_counts).mean(axis=1).sum() * math.pi * 200**2, rel=0.02
        )


def test_lift_confidence_intervals_contain_exact_lift(sample):
    actual, expected = sample(
        effects.lift_confidence_intervals,
        "SELECT boro, blocks, lift FROM area_filming_lift WHERE level = 'borough' AND expected > 0",
        "area_filming_lift",
    )
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(low <= lift <= high for _, _, lift, low, high in actual)


def test_street_name_suggestions_match_brute_force(sample):
    actual, ((known_names, permit_names),) = sample(
        streets.street_name_suggestions,
        """SELECT (SELECT list_distinct(list(street_a)) FROM intersection_lookup),
                  flatten(list([main_street, from_street, to_street]))
           FROM permit_segments WHERE parsed""",
        "intersection_lookup",
        "permit_segments",
    )
    expected = []
    for name, mentions in Counter(
        name for name in permit_names if name and name not in known_names
    ).items():
        candidates = (
            known
            for known in known_names
            if abs(len(known.upper()) - len(name.upper())) <= 2
        )
        scored = (
            (edit_distance(name.upper(), candidate.upper()), candidate)
            for candidate in candidates
        )
        distance, best_match = min(scored, default=(3, ""))
        expected.append(
            (
                name,
                mentions,
                *((best_match, distance) if distance <= 2 else (None, None)),
            )
        )
    assert_same_rows(actual, expected)
