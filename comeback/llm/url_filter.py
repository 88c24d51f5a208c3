"""Allow or block URLs by rule, falling back to host reputation when no rule matches."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm import urls
from comeback.llm.frames import stored
from comeback.llm.shrinkage import beta_quantile, fit_hierarchy
from comeback.llm.url_lists import ALLOW, BLOCK, listed_suffix_labels, with_longest_rule
from comeback.llm.workers import ship_package, unused_column_name
from comeback.operators.skew import skew_aware_left_join

MAX_BAD_RATE = 0.5
CONFIDENCE = 0.95


class Rule(NamedTuple):
    """Matches a lower-case host and all its subdomains when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] | DataFrame = (),
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and reputation columns based on ``url``.

    ``outcomes`` holds labelled pages with columns ``url`` and ``bad``. Each row is one observation,
    including duplicates; rows with a null ``bad`` are not counted. A host's bad-page rate is shrunk
    towards its registered domain's rate, which is shrunk towards its suffix's and in turn the global
    rate, so an unseen host inherits from the nearest observed level. The reputation columns are
    ``labelled_pages``, the posterior mean ``bad_rate``, and ``bad_rate_bound``, the lower credible
    bound at the given ``confidence``.

    The longest matching rule applies, and block rules win ties. If no rule matches, a URL is blocked
    when the bound exceeds ``max_bad_rate``, which never happens without outcomes. URLs that are null
    or have no ``://`` get an empty host and path, and share the empty host's reputation.

    A short sequence of ``rules`` is evaluated inline without a shuffle. Pass a large blocklist as a
    DataFrame to match it with a join. Given a table of public ``suffixes``, each tenant of a hosting
    service is a separate registered domain. See ``url_lists`` for both schemas.
    """
    join_key = unused_column_name(pages)
    reputation = _compute_host_reputation(
        pages, outcomes, confidence, suffixes
    ).withColumnRenamed("site", join_key)
    url = F.col("url")
    df = pages.withColumns(
        {"host": urls.extract_host(url), "path": urls.extract_path(url)}
    )
    df = df.drop(*reputation.columns)
    df = skew_aware_left_join(
        df.withColumn(join_key, F.xxhash64(urls.normalise_host(df.host))),
        reputation,
        [join_key],
    )

    match_col = unused_column_name(df, "winner")
    if isinstance(rules, DataFrame):
        df = with_longest_rule(df, rules, match_col)
    else:
        df = df.withColumn(match_col, _longest_matching_rule(rules))
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce(F.col(match_col)["verdict"], reputation_verdict)
    return df.withColumns({"rule": F.col(match_col)["rule"], "verdict": verdict}).drop(
        join_key, match_col
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule allows or blocks: {sorted(invalid_verdicts)}")
    dotted_host = F.concat(F.lit("."), "host")
    ordered = sorted(
        rules, key=lambda r: (len(r.host + r.path), r.verdict == BLOCK, len(r.host))
    )
    matches = [
        F.when(
            dotted_host.endswith(f".{host}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in reversed(ordered)
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _compute_host_reputation(
    pages: DataFrame, outcomes: DataFrame, confidence: float, suffixes: DataFrame | None
) -> DataFrame:
    """Return one narrow reputation row per host in either input, keyed by hostname hash."""
    ship_package(pages.sparkSession)

    @F.arrow_udf("double")
    def lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(alpha.to_numpy(), beta.to_numpy(), 1 - confidence)
        )

    observations = outcomes.select("url", F.col("bad").cast("double").alias("hit"))
    df = observations.unionByName(pages.select("url"), allowMissingColumns=True)
    df = df.select("hit", urls.normalise_host(urls.extract_host(df.url)).alias("name"))
    suffix_labels = None
    if suffixes is not None:
        suffix_lookup = listed_suffix_labels(df, suffixes)
        df = skew_aware_left_join(
            df.withColumn("site", F.xxhash64("name")), suffix_lookup, ["site"]
        )
        suffix_labels = F.col("suffix_labels")
    levels = {
        "suffix": F.xxhash64(urls.public_suffix(df["name"], suffix_labels)),
        "domain": F.xxhash64(urls.registered_domain(df["name"], suffix_labels)),
        "site": F.xxhash64("name"),
    }
    hierarchy = fit_hierarchy(df.withColumns(levels), list(levels))
    alpha, beta = hierarchy.posterior()
    return stored(
        hierarchy.leaves.select(
            "site",
            F.col("site_trials").alias("labelled_pages"),
            (alpha / (alpha + beta)).alias("bad_rate"),
            lower_bound(alpha, beta).alias("bad_rate_bound"),
        )
    )
