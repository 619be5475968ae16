"""Filter pages by explicit URL rules and host reputation.

A host's true bad-page rate is unknown, and most hosts have few or no labelled pages. A host's beta
prior comes from the other hosts in its registered domain, the domain's from the other domains with
its suffix, and the suffix's from the rest of the corpus. The intraclass correlation is estimated
at every level by the method of moments, which also limits the influence of one large host on its
domain. A host is blocked only when the lower bound of its posterior exceeds the threshold, so a
single bad page is not enough to block it.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    when,
)

from geopanel.functions.columns import named_exprs
from geopanel.llm.expressions import ascii_lower, null_to_empty
from geopanel.llm.partitioning import broadcast_or_salted_join
from geopanel.operators.keyed import salted_join
from geopanel.session import materialize

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For any other host, the suffix is its last label.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)

_LEVELS = ("host", "domain", "suffix", "corpus")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Lower and upper bounds on the estimated correlation between two pages in the same group.
_CORRELATION_RANGE = (0.001, 0.5)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, on paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    """Return the lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``, or empty."""
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or empty if there is no host part."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns the id, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``lower_bound``.
    The longest matching rule applies, with ties going to the first. If no rule matches, ``rule`` is
    null and the page is blocked if the lower bound from `compute_host_reputation` exceeds
    ``max_bad_rate``.

    A URL that is null or has no ``://`` gets an empty host and path, and the empty host is scored
    like any other. Each input row produces one output row, regardless of its id or length. Empty
    input produces empty output, and other columns are ignored.
    """
    parsed_urls = pages.select(
        col(id_column).alias("id"),
        extract_host(url_column).alias("host"),
        extract_path(url_column).alias("path"),
    )
    unlabelled = pages.select(col(url_column).alias("url"))
    observations = outcomes.select("url", "bad").unionByName(
        unlabelled, allowMissingColumns=True
    )
    reputation = compute_host_reputation(
        observations, confidence=confidence, suffixes=suffixes
    )

    rule = _match_longest_rule(rules)
    reputation_verdict = when(col("lower_bound") > max_bad_rate, BLOCK).otherwise(ALLOW)
    return salted_join(parsed_urls, reputation, ["host"], struct("id", "path")).select(
        col("id").alias(id_column),
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_rate",
        "lower_bound",
    )


def compute_host_reputation(
    outcomes: DataFrame,
    *,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Compute the posterior ``bad_rate`` and its ``lower_bound`` for each ``host``.

    The result also includes the ``labelled`` and ``bad`` page counts. ``outcomes`` has a ``url``
    and a boolean ``bad`` for each page and is not deduplicated. Null outcomes are not counted, but
    their hosts are still scored using the prior from related hosts. With no labels at all, every
    host has a rate of 0.5 and a lower bound near 0.
    """
    groups = materialize(
        outcomes.groupBy(extract_host("url").alias("host"))
        .agg(*named_exprs(labelled="double(count(bad))", bad="double(count_if(bad))"))
        .select(
            "*",
            *_extract_domain_and_suffix(col("host"), suffixes),
            lit("").alias("corpus"),
        )
    )
    # Aggregate bottom-up. Pages in a group are correlated, so divide counts by the design effect.
    child_levels = []
    for parent_index, level in enumerate(_LEVELS[:-1], 1):
        correlation = _estimate_correlation(groups, _LEVELS[parent_index])
        page_weight = 1 / (1 + (greatest("labelled", lit(1.0)) - 1) * correlation)
        groups = groups.withColumn("worth", page_weight)
        child_levels.append((groups, level, _LEVELS[parent_index], correlation))
        weighted_counts = named_exprs(
            labelled="sum(worth * labelled)", bad="sum(worth * bad)"
        )
        groups = materialize(
            groups.groupBy(*_LEVELS[parent_index:]).agg(*weighted_counts)
        )

    # Propagate priors top-down, starting from a uniform prior for the corpus.
    posteriors = groups.selectExpr(
        "corpus", "1 + bad AS alpha", "1 + labelled - bad AS beta"
    )
    for children, level, parent_level, correlation in reversed(child_levels):
        parents = posteriors.select(parent_level, "alpha", "beta")
        posteriors = _shrink(
            broadcast_or_salted_join(children, parents, parent_level, level),
            correlation,
        )
    return posteriors.select(
        "host",
        *named_exprs(
            labelled="bigint(labelled)",
            bad="bigint(bad)",
            bad_rate="alpha / (alpha + beta)",
        ),
        beta_lower_bound(col("alpha"), col("beta"), confidence).alias("lower_bound"),
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return a beta distribution's lower bound at ``confidence``, using Paulson's approximation.

    Shape parameters below 0.5 are outside its valid range, so their bound errs on the low side.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.5))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    margin = greatest((1 - a) ** 2 - z * z * a, lit(0.0))
    cube_root = margin / ((1 - a) * (1 - b) + z * sqrt(a * (1 - b) ** 2 + b * margin))
    odds = alpha / beta * cube_root**3
    return when(alpha >= 0.5, 1 - 1 / (1 + odds)).otherwise(0.0)


def _extract_domain_and_suffix(host: Column, suffixes: Collection[str]) -> list[Column]:
    """Extract a host's registered ``domain`` and ``suffix``. IP addresses get an empty suffix."""
    hostname = regexp_replace(host, r"(?s)\A.*@|\.?(:[0-9]*)?\z", "")
    num_suffix_labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_public_suffix = substring_index(hostname, ".", -count).isin(*suffixes)
        num_suffix_labels = when(is_public_suffix, count).otherwise(num_suffix_labels)

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -count)

    is_ip_address = hostname.rlike(r"\A([0-9.]+\z|\[)")
    suffix = (
        when(is_ip_address, "")
        .otherwise(get_last_labels(num_suffix_labels))
        .alias("suffix")
    )
    domain = (
        when(is_ip_address, hostname)
        .otherwise(get_last_labels(num_suffix_labels + 1))
        .alias("name")
    )
    return [struct(domain, suffix).alias("domain"), suffix]


def _shrink(groups: DataFrame, correlation: float) -> DataFrame:
    """Replace the parent's ``alpha`` and ``beta`` with each group's own posterior parameters."""
    # Subtract the group's own pages from the parent's posterior to avoid double counting.
    alpha = expr("greatest(alpha - worth * bad, 1e-9)")
    beta = expr("greatest(beta - worth * (labelled - bad), 1e-9)")
    # The group's prior keeps the same mean but is widened by the between-group variance.
    prior_scale = (1 - correlation) / (1 + correlation * (alpha + beta))
    return groups.withColumns(
        {
            "alpha": prior_scale * alpha + col("bad"),
            "beta": prior_scale * beta + col("labelled") - col("bad"),
        }
    )


def _estimate_correlation(groups: DataFrame, parent_level: str) -> float:
    """Estimate the beta-binomial correlation from the overdispersion among sibling groups."""
    # Single-page groups cannot separate overdispersion from sampling variance and only add noise.
    sibling_stats = (
        groups.filter("labelled >= 2")
        .groupBy(parent_level)
        .agg(
            *named_exprs(
                freedom="count(*) - 1",
                mean="avg(bad / labelled)",
                scatter="var_samp(bad / labelled)",
                chance="avg(1 / labelled)",
            )
        )
    )
    page_variance = "(mean * (1 - mean) + scatter / (freedom + 1))"
    ratio = f"""try_divide(sum(freedom * (scatter - {page_variance} * chance)),
                           sum(freedom * {page_variance} * (1 - chance)))"""
    estimate = sibling_stats.selectExpr(ratio).first()[0]
    lower, upper = _CORRELATION_RANGE
    return upper if estimate is None else min(max(round(estimate, 6), lower), upper)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching host and path, or null."""
    dot_prefixed_host = concat(lit("."), "host")
    matches = (
        when(
            dot_prefixed_host.endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
