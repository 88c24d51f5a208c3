import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from comeback.llm import queries, urls
from comeback.llm.shrinkage import beta_quantile, fit_hierarchy
from comeback.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

# All hosts and outcomes in this module are synthetic.
OUTCOMES_SCHEMA = "url string, bad boolean"


def test_classify_urls_parses_host_and_path_and_applies_rules(spark):
    long_path = "/" + "p" * 200_000
    expected = {
        "HTTP://W.Example.ORG/en/17?/es/": (
            "w.example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/en/27#/es/": ("example.org", "/en/27", "org/", ALLOW),
        "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", ALLOW),
        "https://example.org?u=http://a.com/de/": ("example.org", "", None, ALLOW),
        "https://É.com/DE/": ("É.com", "/DE/", None, ALLOW),
        "https://com/de/\nx": ("com", "/de/\nx", "com/de/", BLOCK),
        "https://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "https://tie.test/": ("tie.test", "/", "test/", BLOCK),
        f"ftp://a.net{long_path}": ("a.net", long_path, None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    duplicated_rows = [(url, 1, 2) for url in expected] * 2
    pages_df = spark.createDataFrame(duplicated_rows, ["url", "host", "bad_rate"])
    rules = [*queries.URL_RULES, Rule(ALLOW, "test", "/"), Rule(BLOCK, "test", "/")]
    empty_outcomes_df = spark.createDataFrame([], OUTCOMES_SCHEMA)
    rows = classify_urls(pages_df, empty_outcomes_df, rules).collect()
    assert len(rows) == 2 * len(expected)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == expected
    assert classify_urls(pages_df.limit(0), empty_outcomes_df).collect() == []


def test_sparse_and_unseen_hosts_shrink_toward_domain_rate(spark):
    observations = [
        (f"h{n}.d{d}.test", k == 0)
        for d in range(8)
        for n in range(4)
        for k in range(20)
    ]
    observations += [(f"h{n}.spam.test", k > 0) for n in range(4) for k in range(20)]
    observations += [
        ("once.d0.test", True),
        ("lucky.spam.test", False),
        ("h0.d0.test", None),
    ]
    observations += [("hacked.d1.test", True)] * 60
    outcomes_df = spark.createDataFrame(
        [(f"http://{host}/", bad) for host, bad in observations], OUTCOMES_SCHEMA
    )
    expected = {
        **dict.fromkeys(
            ["h0.d0.test", "once.d0.test", "new.d2.test", "new.invalid"], ALLOW
        ),
        **dict.fromkeys(["new.spam.test", "me@hacked.d1.test.:8080"], BLOCK),
        "lucky.spam.test": ALLOW,
    }
    pages_df = spark.createDataFrame(
        [(f"https://{host}/a",) for host in expected], "url string"
    )
    rows = {row.host: row for row in classify_urls(pages_df, outcomes_df).collect()}
    assert {host: row.verdict for host, row in rows.items()} == expected
    assert (
        rows["lucky.spam.test"].bad_rate_bound < 0.5 < rows["lucky.spam.test"].bad_rate
    )
    assert rows["h0.d0.test"].labelled_pages == 20
    assert all(0 <= row.bad_rate_bound < row.bad_rate < 1 for row in rows.values())


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = [
        ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        ("www.example.com", "example.com", "com"),
        ("192.0.2.1", "192.0.2.1", ""),
        ("localhost", "localhost", "localhost"),
    ]
    host_col = F.col("_1")
    columns = host_col, urls.registered_domain(host_col), urls.public_suffix(host_col)
    assert spark.createDataFrame(expected).select(*columns).collect() == expected


def test_fit_hierarchy_recovers_prior_strength(spark):
    rng = random.Random(1)
    rates = [rng.betavariate(4, 16) for _ in range(3000)]
    rows = [
        (n, float(rng.random() < p))
        for n, p in enumerate(rates)
        for _ in range(1 + n % 60)
    ]
    hierarchy = fit_hierarchy(
        spark.createDataFrame(rows, "host long, hit double"), ["host"]
    )
    assert hierarchy.overall_rate == pytest.approx(0.2, abs=0.02)
    assert hierarchy.strengths["host"] == pytest.approx(20, rel=0.15)


@pytest.mark.parametrize("share", [0.05, 0.9])
def test_beta_quantiles_match_empirical_quantiles(share):
    alpha, beta = np.array(
        [(1, 1), (0.2, 9), (30, 0.4), (5, 15), (2e8, 6e8), (0.5, 0.5)]
    ).T
    samples = np.random.default_rng(1).beta(alpha, beta, (400_000, len(alpha)))
    expected = np.quantile(samples, share, axis=0)
    assert beta_quantile(alpha, beta, share) == pytest.approx(expected, abs=0.002)


def test_url_verdicts_classifies_every_page_using_labels(spark, sample_dir):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    pages = queries.read_table(spark, sample_dir, "pages").select("page_id").collect()
    assert sorted(row.page_id for row in rows) == sorted(page.page_id for page in pages)
    assert {row.verdict for row in rows} == {ALLOW, BLOCK}
    assert max(row.labelled_pages for row in rows) > 3
