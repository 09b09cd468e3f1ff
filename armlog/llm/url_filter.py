"""Allow or block pages by URL, using explicit rules first and host reputation as the fallback.

Host reputation is a beta posterior over the host's rate of good pages. The prior is hierarchical:
a host's prior comes from the other hosts in its registered domain, the domain's from the other
domains under its public suffix, and the suffix's from all pages. Prior strength is estimated at
each level from the overdispersion among siblings, so hosts with few or no labelled pages are
shrunk towards related hosts. A host is blocked only if its posterior upper bound is too low.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
)

from armlog.llm.corpus import ascii_lower, save, sanitise_text
from armlog.sources.scratch import materialize_lookup

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. For any other host, the suffix is its last label.
PUBLIC_SUFFIXES = tuple(
    "ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn "
    "com.hk com.mx com.sg com.tr com.tw edu.au gov.uk ne.jp net.au or.jp org.au org.uk".split()
)

_HOST_LEVELS = ("suffix", "domain", "site")
# Bounds on the prior strength, as a pseudo-count of pages.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 200.0


@dataclass(frozen=True)
class Reputation:
    """Labelled page counts per site, the global ``good_rate``, and the prior strength per level."""

    counts: DataFrame
    good_rate: float
    strengths: dict[str, float]
    public_suffixes: Sequence[str]

    def of_hosts(self, hosts: DataFrame, credibility: float = 0.95) -> DataFrame:
        """Return the posterior mean ``good_rate`` and one-sided ``upper_bound`` per ``host``."""
        stats = hosts.select(
            "host", *_host_hierarchy(col("host"), self.public_suffixes)
        )
        for level in _HOST_LEVELS:
            totals = (F.sum(name).alias(f"{level}_{name}") for name in ("good", "n"))
            stats = stats.join(
                materialize_lookup(self.counts.groupBy(level).agg(*totals)),
                level,
                "left",
            )
        mean = lit(self.good_rate)
        for level, child in zip(_HOST_LEVELS, [*_HOST_LEVELS[1:], None]):
            # Subtract the child level's pages to avoid double counting.
            good = col(f"{level}_good") - (col(f"{child}_good") if child else 0)
            n = col(f"{level}_n") - (col(f"{child}_n") if child else 0)
            weight = n + self.strengths[level]
            mean = (good + self.strengths[level] * mean) / weight
        posterior = stats.fillna(0).select(
            "host", mean.alias("good_rate"), weight.alias("weight")
        )
        bound = _beta_upper_bound(col("good_rate"), col("weight"), credibility)
        return posterior.select("host", "good_rate", bound.alias("upper_bound"))


def extract_host(url: Column | str = "url") -> Column:
    """Extract the host, from the first ``://`` up to a ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return ascii_lower(regexp_extract(sanitise_text(url), "://([^/?#]*)", 1))


def extract_path(url: Column | str = "url") -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return regexp_extract(sanitise_text(url), "://[^/?#]*([^?#]*)", 1)


def fit_reputation(
    outcomes: DataFrame, public_suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> Reputation:
    """Fit host reputation on ``outcomes`` with a host in ``url`` and a boolean ``good`` label."""
    labelled = outcomes.select(
        extract_host().alias("host"), col("good").cast("int")
    ).dropna()
    by_host = labelled.groupBy("host").agg(
        F.sum("good").alias("good"), F.count("*").alias("n")
    )
    counts = save(
        by_host.where(col("host") != "")
        .groupBy(*_host_hierarchy(col("host"), public_suffixes))
        .agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    )
    good, n = counts.agg(F.sum("good"), F.sum("n")).fillna(0).first()
    strengths = {
        level: _estimate_prior_strength(counts, depth)
        for depth, level in enumerate(_HOST_LEVELS)
    }
    return Reputation(counts, (good + 1) / (n + 2), strengths, public_suffixes)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    reputation: Reputation,
    min_good_rate: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``good_rate`` and ``upper_bound``.

    No pages are dropped, and existing columns with these names are overwritten. Rules with a null
    ``host``, ``path`` or ``verdict`` are ignored. A rule matches its host and any subdomain when
    its path is a prefix of the page's path. The longest match takes precedence, with ties broken
    by the longer host and then in favour of blocking. If no rule matches, ``rule`` is null and the
    page is blocked if its host's upper bound is below ``min_good_rate``.
    """
    with_host = pages.select(struct("*").alias("page"), extract_host().alias("host"))
    hosts = save(with_host.select("host").distinct())
    host_lookup = reputation.of_hosts(hosts).join(
        _match_host_rules(hosts, rules), "host", "left"
    )

    path = extract_path("page.url")
    best_rule = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule["path"]))
    )
    fallback_verdict = when(col("upper_bound") < min_good_rate, BLOCK).otherwise(ALLOW)
    new_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": concat("winner.host", "winner.path"),
        "verdict": coalesce("winner.verdict", fallback_verdict),
        "good_rate": col("good_rate"),
        "upper_bound": col("upper_bound"),
    }
    page_cols = {
        name: col("page")[name]
        for name in pages.columns
        if name.lower() not in new_cols
    }
    joined = with_host.join(materialize_lookup(host_lookup), "host").withColumn(
        "path", path
    )
    joined = joined.withColumn("winner", best_rule)
    return joined.select(
        *(column.alias(name) for name, column in (page_cols | new_cols).items())
    )


def _host_hierarchy(host: Column, public_suffixes: Sequence[str]) -> list[Column]:
    """Return the ``suffix``, ``domain`` and ``site`` columns for a host.

    ``site`` is the host without user info, port or trailing dot. An IP address is its own domain,
    and all IP addresses share the empty suffix.
    """
    site = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    n_labels = lit(1)
    for length in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        is_public_suffix = substring_index(site, ".", -length).isin(
            list(public_suffixes)
        )
        n_labels = when(is_public_suffix, length).otherwise(n_labels)
    is_ip_address = site.rlike(r"\A([\d.]+\z|\[)")

    def last_labels(count: Column) -> Column:
        return call_function("substring_index", site, lit("."), -count)

    return [
        when(is_ip_address, "").otherwise(last_labels(n_labels)).alias("suffix"),
        when(is_ip_address, site).otherwise(last_labels(n_labels + 1)).alias("domain"),
        site.alias("site"),
    ]


def _estimate_prior_strength(counts: DataFrame, depth: int) -> float:
    """Estimate the prior strength at one level by the beta-binomial method of moments.

    With intraclass correlation ``r``, the chi-square statistic across siblings exceeds its degrees
    of freedom by ``r`` times the ``room`` column computed below. The strength is ``1 / r - 1``.
    """
    good = F.sum("good").cast("double")
    n = F.sum("n").cast("double")
    level_counts = counts.groupBy(*_HOST_LEVELS[: depth + 1]).agg(
        good.alias("good"), n.alias("n")
    )
    rate, dof = good / n, F.count("*") - 1
    sum_squares = F.sum(col("good") ** 2 / col("n")) - good * rate
    parent_stats = level_counts.groupBy(*_HOST_LEVELS[:depth]).agg(
        (try_divide(sum_squares, rate * (1 - rate)) - dof).alias("excess"),
        (n - F.sum(col("n") ** 2) / n - dof).alias("room"),
    )
    excess, max_excess = (
        parent_stats.dropna().agg(F.sum("excess"), F.sum("room")).fillna(0).first()
    )
    if max_excess < 1:
        return _MIN_STRENGTH
    correlation = max(excess / max_excess, 1 / (_MAX_STRENGTH + 1))
    return max(1 / correlation - 1, _MIN_STRENGTH)


def _beta_upper_bound(
    mean: Column, concentration: Column, credibility: float
) -> Column:
    """Return an upper beta quantile, using Paulson's approximation for the cube root of the odds.

    If either class has too few observations for the approximation, the bound is an overestimate.
    """
    z = NormalDist().inv_cdf(credibility)
    alpha, beta = (
        greatest(rate * concentration, lit(0.25)) for rate in (mean, 1 - mean)
    )
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    divisor = (1 - b) ** 2 - z**2 * b
    root = ((1 - a) * (1 - b) + z * sqrt((1 - a) ** 2 * b + a * divisor)) / divisor
    return when(divisor > 0, 1 - beta / (alpha * root**3 + beta)).otherwise(1.0)


def _match_host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` that match each ``host`` or one of its parent domains.

    The struct fields are ordered so that the maximum is the rule with the highest precedence.
    """
    host = ascii_lower(col("host")).alias("host")
    rules = rules.select(host, "path", "verdict").dropna()
    depth = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    suffixes = array_distinct(
        array(*(substring_index("host", ".", ~n) for n in range(depth)))
    )
    rule = struct(
        F.length(concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        "host",
        "path",
    )
    return (
        hosts.withColumn("ending", explode(suffixes))
        .join(rules.select(col("host").alias("ending"), rule.alias("rule")), "ending")
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )
