"""Tests for URL rules against a reference implementation, and for host reputation scoring."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from armlog.llm.queries import URL_RULES, url_verdicts
from armlog.llm.url_filter import fit_reputation, classify_urls
from tests.llm.support import read_column_by_id


def reference_match_rule(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        r for r in rules if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
    ]
    best_rule = max(
        matching_rules, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None
    )
    return (
        host,
        path,
        best_rule and best_rule[0] + best_rule[1],
        best_rule[2] if best_rule else "allow",
    )


def create_outcomes_df(spark, counts):
    rows = [
        (f"http://{host}/", n < n_good)
        for host, n_good, n_total in counts
        for n in range(n_total)
    ]
    return spark.createDataFrame(rows, "url string, good boolean")


def run_url_filter(spark, urls, rules, reputation):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages_df = pages_df.withColumns({"Host": lit(1), "rules": lit("mine")})
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    return classify_urls(pages_df, rules, reputation).sort("page_id")


def test_url_verdicts_applies_longest_matching_rule(spark, data_dir):
    urls = read_column_by_id(f"{data_dir}/sf0.01", "pages", "url")
    actual = {
        row.page_id: row[1:5]
        for row in url_verdicts(spark, f"{data_dir}/sf0.01").collect()
    }
    assert actual == {
        page_id: reference_match_rule(url, URL_RULES) for page_id, url in urls.items()
    }


def test_handles_edge_case_urls_and_rules_without_reputation_data(spark):
    rules = [
        *URL_RULES,
        ("a.org", "/f", "block"),
        ("b.org", "", "allow"),
        ("b.org", "", "block"),
    ]
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "x://net",
        "x://NET/",
        "x://planet/",
        "x://b.org",
    ]
    urls += [
        "http://A.Example.net/en/?q=/",
        "http://example.net/EN/",
        "http://example.net:80/",
    ]
    urls += [
        "http://example.net?/en/",
        "a?b=http://a.org/fr/#x",
        "http://É.net/\n/http://c.org/",
    ]
    urls += [
        "http://" + "a." * 50_000 + "net/",
        "http://notexample.com/de/",
        "x://NET/",
    ]
    reputation = fit_reputation(create_outcomes_df(spark, []))
    classified_df = run_url_filter(
        spark, urls, [*rules, *rules, (None, "/", "block")], reputation
    )
    assert classified_df.columns[:4] == ["page_id", "url", "rules", "host"]
    assert [row[3:7] for row in classified_df.collect()] == [
        reference_match_rule(url, rules) for url in urls
    ]
    assert run_url_filter(spark, [], [], reputation).isEmpty()


def test_host_reputation_combines_host_and_parent_domain_outcomes(spark):
    counts = [(f"h{n}.good{d}.co.uk", 18, 20) for d in range(6) for n in range(4)]
    counts += [(f"h{n}.junk.co.uk", 1, 20) for n in range(4)]
    counts += [("unlucky.good0.co.uk", 0, 1), ("hacked.good1.co.uk", 0, 30)]
    expected_verdicts = {
        "new.junk.co.uk": "block",
        "user@new.junk.co.uk.:8080": "block",
        "hacked.good1.co.uk": "block",
        "unlucky.good0.co.uk": "allow",
        "unknown.co.uk": "allow",
        "192.0.2.1": "allow",
        "h0.junk.co.uk": "allow",
    }
    urls = [f"http://{host}/" for host in expected_verdicts]
    rules = [("h0.junk.co.uk", "/", "allow")]
    rows = run_url_filter(
        spark, urls, rules, fit_reputation(create_outcomes_df(spark, counts))
    ).collect()
    assert {row.host: row.verdict for row in rows} == expected_verdicts


def test_prior_and_upper_bound_match_known_beta_distribution(spark):
    rng = np.random.default_rng(4)
    true_rates = {
        f"h{n}.example.org": rate for n, rate in enumerate(rng.beta(7, 3, 1500))
    }
    counts = [
        (host, int(rng.binomial(12, rate)), 12) for host, rate in true_rates.items()
    ]
    reputation = fit_reputation(create_outcomes_df(spark, counts))
    assert reputation.strengths["site"] == pytest.approx(10, rel=0.2)
    rows = reputation.of_hosts(
        spark.createDataFrame(zip(true_rates), "host string")
    ).collect()
    assert (
        0.92 < np.mean([true_rates[row.host] <= row.upper_bound for row in rows]) < 0.98
    )
    shrinkage_mse = np.mean(
        [(row.good_rate - true_rates[row.host]) ** 2 for row in rows]
    )
    assert shrinkage_mse < 0.7 * np.mean(
        [(n_good / 12 - true_rates[host]) ** 2 for host, n_good, _ in counts]
    )
