"""Tests for URL rule and public suffix tables. All hosts, rules and outcomes are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from comeback.llm import queries
from comeback.llm.url_lists import (
    ALLOW,
    BLOCK,
    RULES_SCHEMA,
    listed_suffix_labels,
    with_longest_rule,
)
from comeback.sources.tables import create_small_dataframe


def reference_longest_matching_rule(host, path, rules):
    normalized_rules = [
        (v, suffix.lower(), prefix or "")
        for v, suffix, prefix in rules
        if suffix is not None
    ]
    matches = [
        (
            len(suffix + prefix),
            verdict == BLOCK,
            len(suffix),
            (suffix + prefix, verdict),
        )
        for verdict, suffix, prefix in normalized_rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return max(matches)[-1] if matches else None


@pytest.mark.parametrize(
    "max_broadcast_rows", [10_000, 0], ids=["broadcast", "shuffled"]
)
def test_longest_rule_matches_brute_force_reference(spark, max_broadcast_rows):
    rng = random.Random(1)

    def generate_host_and_path(num_labels, num_chars):
        path = "/" + "".join(rng.choices("x/é😀", k=num_chars))
        return ".".join(rng.choices(["a", "b", "ab", "ü"], k=num_labels)), path

    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_and_path(2 + n % 2, n % 3))
        for n in range(60)
    ]
    rules += [(BLOCK, "crowded.test", f"/user/{n}/") for n in range(2000)]
    rules += [
        (ALLOW, "Crowded.TEST", None),
        (BLOCK, None, "/"),
        (BLOCK, "a", "x"),
        *rules[:5],
    ]
    rules += [
        (ALLOW, "w.tie.test", "/"),
        (BLOCK, "tie.test", "/12"),
        (BLOCK, "test", "/123456"),
    ]
    pages = [generate_host_and_path(1 + n % 5, n % 4) for n in range(400)] + [
        ("crowded.test", "/user/17/a")
    ] * 200
    pages += [
        ("w.crowded.test", "/user/17"),
        ("w.tie.test", "/1234567"),
        ("", ""),
        ("..", "/"),
    ]
    pages += [("a." * 50_000 + "crowded.test", "/user/3/" + "p" * 100_000)]
    pages_df = create_small_dataframe(
        spark, [(*page, 7) for page in pages], "host string, path string, fit int"
    )

    rules_df = create_small_dataframe(spark, rules, RULES_SCHEMA)
    actual = with_longest_rule(
        pages_df, rules_df, "winner", max_broadcast_rows
    ).collect()
    expected = {
        page: reference_longest_matching_rule(*page, rules) for page in set(pages)
    }
    assert sorted(map(tuple, actual)) == [
        (*page, 7, expected[page]) for page in sorted(pages)
    ]
    assert expected["w.tie.test", "/1234567"] == ("tie.test/12", BLOCK)
    assert {rule and rule[1] for rule in expected.values()} == {ALLOW, BLOCK, None}


def test_empty_rules_match_nothing_and_invalid_verdicts_raise(spark):
    pages_df = create_small_dataframe(
        spark, [("a.test", "/")], "host string, path string"
    )
    rules_df = create_small_dataframe(
        spark, [("maybe", "test", "/"), (None, "test", "/")], RULES_SCHEMA
    )
    assert with_longest_rule(pages_df, rules_df.limit(0), "winner").collect() == [
        ("a.test", "/", None)
    ]
    with pytest.raises(ValueError, match="2 do neither"):
        with_longest_rule(pages_df, rules_df, "winner")


def test_suffix_lookup_handles_wildcards_exceptions_and_longest_match(spark):
    entries = [
        "test",
        "Pages.test",
        "test",
        "*.zone",
        "!city.zone",
        "// a comment",
        "",
        None,
    ]
    expected = {
        "www.shop.test": 1,
        "ann.pages.test": 2,
        "ann.mypages.test": 1,
        "a.b.north.zone": 2,
        "www.city.zone": 1,
        "zone": None,
        "unlisted.invalid": None,
        "": None,
    }
    hosts_df = create_small_dataframe(spark, zip(expected), "name string")
    label_counts_df = listed_suffix_labels(
        hosts_df, create_small_dataframe(spark, zip(entries), "suffix string")
    )
    joined_df = hosts_df.join(
        label_counts_df, F.xxhash64("name") == label_counts_df.site, "left"
    )
    assert dict(joined_df.select("name", "suffix_labels").collect()) == expected


def test_lookup_tables_add_rules_and_isolate_shared_hosting_tenants(spark, tmp_path):
    def write_table(name, rows, schema):
        create_small_dataframe(spark, rows, schema).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    def collect_unseen_host_verdicts():
        rows = (
            queries.url_verdicts(spark, str(tmp_path))
            .filter("labelled_pages = 0")
            .collect()
        )
        return {row.host: (row.rule, row.verdict) for row in rows}

    tenants = ["spam", *(f"t{n}" for n in range(6))]
    observations = [
        (f"h{n}.{tenant}.pages.test", tenant == "spam")
        for tenant in tenants
        for n in range(3)
    ]
    observations *= 20
    unseen_hosts = [
        "new.spam.pages.test",
        "new.t0.pages.test",
        "new.t1.pages.test",
        "example.org",
    ]
    hosts = [host for host, _ in observations] + unseen_hosts
    pages = [(n, f"https://{host}/{n}.html") for n, host in enumerate(hosts)]
    labels = [(n, 1, int(bad)) for n, (_, bad) in enumerate(observations)]
    write_table("pages", pages, "page_id long, url string")
    write_table("labels", labels, "doc_id long, quality int, toxic int")
    assert collect_unseen_host_verdicts()["new.spam.pages.test"] == (None, ALLOW)

    write_table("public_suffixes", [("test",), ("pages.test",)], "suffix string")
    write_table("url_rules", [(BLOCK, "t1.pages.test", None)], RULES_SCHEMA)
    expected = [(None, BLOCK), (None, ALLOW), ("t1.pages.test", BLOCK), ("org/", ALLOW)]
    assert collect_unseen_host_verdicts() == dict(zip(unseen_hosts, expected))
