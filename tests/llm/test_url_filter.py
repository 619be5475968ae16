import numpy as np
import pytest
from pyspark.sql.functions import col

from geopanel.llm import url_filter
from geopanel.llm.queries import URL_RULES
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, create_df

PAGES = "page_id bigint, url string"
OUTCOMES = "url string, bad boolean"


def make_page_outcomes(spark, host_counts):
    """Build one outcome row per page from (host, bad page count, total page count) tuples."""
    rows = [
        (f"http://{host}/", n < num_bad)
        for host, num_bad, num_pages in host_counts
        for n in range(num_pages)
    ]
    return create_df(spark, rows, OUTCOMES)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://com/de/a://b", "com", "/de/a://b", "com/de/", "block"),
        ("http://x.com:80/de/", "x.com:80", "/de/", None, "allow"),
        (
            "a\n://É.telecom/de/\n" + "x" * 99_999,
            "É.telecom",
            "/de/\n" + "x" * 99_999,
            None,
            "allow",
        ),
        ("x.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = add_conflicting_columns(
        create_df(spark, [(n, case[0]) for n, case in rows], PAGES), "host", "bad"
    )
    classified = url_filter.classify_urls(
        pages, create_df(spark, [(None, None)], OUTCOMES), URL_RULES
    )
    assert_same_rows(
        classified.drop("bad_rate", "lower_bound"), [(n, *case[1:]) for n, case in rows]
    )


def assert_verdicts(spark, host_counts, blocked, allowed):
    baseline_counts = [(f"h{n}.site{n % 12}.co.uk", n % 2, 20) for n in range(60)]
    pages = create_df(
        spark,
        [(n, f"http://{host}/") for n, host in enumerate(blocked + allowed)],
        PAGES,
    )
    allow_rule = url_filter.Rule("allow", "pardoned.farm.co.uk")
    classified = url_filter.classify_urls(
        pages, make_page_outcomes(spark, baseline_counts + host_counts), [allow_rule]
    )
    expected = dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")
    assert dict(classified.select("host", "verdict").collect()) == expected


def test_evidence_is_pooled_within_registered_domain(spark):
    host_counts = [(f"h{n}.farm.co.uk", 19 - n % 2, 20) for n in range(8)]
    host_counts += [("once.site1.co.uk", 1, 1), ("10.0.0.1", 40, 40)]
    blocked = ["h1.farm.co.uk", "user@unseen.farm.co.uk:8080", "10.0.0.1"]
    allowed = ["once.site1.co.uk", "unseen.co.uk", "10.9.0.1", "pardoned.farm.co.uk"]
    assert_verdicts(spark, host_counts, blocked, allowed)


def test_single_large_bad_host_does_not_block_sibling_hosts(spark):
    host_counts = [("hacked.site2.co.uk", 20_000, 20_000)]
    assert_verdicts(
        spark,
        host_counts,
        ["hacked.site2.co.uk"],
        ["h2.site2.co.uk", "new.site2.co.uk"],
    )


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(1)
    domain_rates = np.repeat(rng.beta(2, 4, 60), 10)
    true_rates = rng.beta(30 * domain_rates, 30 * (1 - domain_rates))
    bad_counts = rng.binomial(6, true_rates)
    hosts = [f"h{n:03d}.d{n // 10}.s{n // 200}" for n in range(600)]
    outcomes = make_page_outcomes(
        spark, [(host, int(count), 6) for host, count in zip(hosts, bad_counts)]
    )
    reputation = (
        url_filter.compute_host_reputation(outcomes).toPandas().sort_values("host")
    )
    assert ((reputation["bad_rate"] - true_rates) ** 2).mean() < 0.35 * (
        (bad_counts / 6 - true_rates) ** 2
    ).mean()
    assert (reputation["lower_bound"] < true_rates).mean() == pytest.approx(
        0.95, abs=0.04
    )


def test_lower_bound_matches_beta_quantile(spark):
    shapes = [
        (1.0, 1.0),
        (2.0, 9.0),
        (30.0, 2.0),
        (900.0, 1000.0),
        (20.0, 0.6),
        (0.01, 0.01),
    ]
    bound = url_filter.beta_lower_bound(col("a"), col("b"), 0.95)
    for a, b, actual in (
        create_df(spark, shapes, "a double, b double").select("*", bound).collect()
    ):
        samples = np.random.default_rng(0).beta(a, b, 200_000)
        assert actual == pytest.approx(np.quantile(samples, 0.05), abs=0.011)


def test_empty_input(spark):
    assert url_filter.classify_urls(
        create_df(spark, [], PAGES), create_df(spark, [], OUTCOMES)
    ).isEmpty()
