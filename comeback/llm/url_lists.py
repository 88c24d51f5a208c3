"""Match hosts against arbitrarily large lists of allow/block rules and public suffixes.

Hosts are joined on their suffixes, and paths on their prefixes, using only the prefix lengths that
have rules for that host suffix. The cost per URL therefore does not grow with the number of rules,
even when they are skewed towards one host. Lookup tables hold only digests and numbers, so their
size can be bounded by a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm import urls
from comeback.llm.frames import scratch, stored
from comeback.llm.workers import lower_ascii, unused_column_name
from comeback.operators.skew import MAX_BROADCAST_ROWS, skew_aware_left_join

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"


def with_longest_rule(
    df: DataFrame,
    rules: DataFrame,
    output_col: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``output_col``, a struct of ``rule`` and ``verdict``, by matching ``host`` and ``path``.

    ``rules`` follows ``RULES_SCHEMA``. The longest matching rule applies; ties go to block rules,
    then to the longer host. The struct is null if no rule matches. Rule hosts are case-insensitive,
    a null path is treated as empty, and a null host matches nothing. Duplicate rules count once,
    and a verdict other than allow or block raises ``ValueError``.
    """
    join_key = unused_column_name(df, "address")
    match_col = unused_column_name(df, "fit")
    best_matches = _find_best_matches(df, rules, max_broadcast_rows).toDF(
        join_key, match_col
    )
    keyed = df.withColumn(join_key, _digest("host", "path"))
    host_length = F.col(match_col)["host_length"]
    path_length = F.col(match_col)["length"] - host_length
    rule = F.concat(F.right("host", host_length), F.left("path", path_length))
    verdict = F.when(F.col(match_col)["blocks"], BLOCK).otherwise(ALLOW)
    best_rule = F.when(
        F.isnotnull(match_col), F.struct(rule.alias("rule"), verdict.alias("verdict"))
    )
    joined = skew_aware_left_join(keyed, best_matches, [join_key], max_broadcast_rows)
    return joined.withColumn(output_col, best_rule).drop(
        *{join_key, match_col} - {output_col}
    )


def _find_best_matches(
    df: DataFrame, rules: DataFrame, max_broadcast_rows: int
) -> DataFrame:
    """Return the best rule's lengths and block flag for each distinct matched host and path."""
    host = lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    with scratch(df.sparkSession) as store:
        entries = store(
            rules.select(
                _digest(host, path).alias("rule"),
                _digest(host).alias("ending"),
                urls.label_count(host).alias("labels"),
                F.length(path).alias("path_length"),
                "verdict",
            ).filter("ending IS NOT NULL")
        )
        is_valid = F.coalesce(F.col("verdict").isin(ALLOW, BLOCK), F.lit(False))
        stats = entries.agg(F.count("*"), F.max("labels"), F.count_if(~is_valid))
        n_rules, max_labels, n_invalid = stats.first()
        if n_invalid:
            raise ValueError(f"a rule allows or blocks, but {n_invalid} do neither")
        lengths = store(
            entries.groupBy("ending").agg(F.collect_set("path_length").alias("lengths"))
        )
        verdicts = store(
            entries.groupBy("rule").agg(F.max(entries.verdict == BLOCK).alias("blocks"))
        )

        host_suffixes = _explode_host_suffixes(
            store(df.select("host", "path").distinct()), "host", max_labels
        )
        # A row of lengths can cover many rules, so base the broadcast decision on the rule count.
        broadcast_limit = max_broadcast_rows if n_rules <= max_broadcast_rows else 0
        candidates = store(
            skew_aware_left_join(host_suffixes, lengths, ["ending"], broadcast_limit)
            .withColumn("path_length", F.explode("lengths"))
            .filter("path_length <= length(path)")
            .select(
                _digest("host", "path").alias("address"),
                _digest(
                    F.right("host", "characters"), F.left("path", "path_length")
                ).alias("rule"),
                F.expr("characters + path_length AS length"),
                F.expr("characters AS host_length"),
            )
        )
        matches = skew_aware_left_join(
            candidates, verdicts, ["rule"], max_broadcast_rows
        ).filter("blocks IS NOT NULL")
        best_match = F.max(F.struct("length", "blocks", "host_length")).alias("fit")
        return stored(matches.groupBy("address").agg(best_match))


def listed_suffix_labels(hosts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return the ``suffix_labels`` count of each matched host, keyed by ``site`` (hashed ``name``).

    ``suffixes`` has a ``suffix`` column in Public Suffix List notation: ``co.uk``, ``*.ck`` for
    every name directly under ``ck``, and ``!www.ck`` for an exception to that wildcard. Exceptions
    take precedence; otherwise the longest entry applies. Null entries and comments match nothing,
    and duplicates count once.
    """
    entry = lower_ascii(F.trim("suffix"))
    base = F.regexp_replace(entry, r"^(!|\*\.)", "")
    is_exception = entry.startswith("!")
    is_wildcard = entry.startswith("*.")
    with scratch(hosts.sparkSession) as store:
        entries = store(
            suffixes.filter(base != "")
            .groupBy(_digest(base).alias("ending"))
            .agg(
                F.max(urls.label_count(base)).alias("depth"),
                F.max(is_exception).alias("is_exception"),
                F.max(is_wildcard).alias("is_wildcard"),
                F.max(~is_exception & ~is_wildcard).alias("is_plain"),
            )
        )
        (max_labels,) = entries.agg(F.max("depth")).first()
        host_suffixes = _explode_host_suffixes(
            store(hosts.select("name").distinct()), "name", max_labels
        )
        suffix_labels_sql = """
            coalesce(
                max(if(is_exception, labels - 1, NULL)),
                max(CASE WHEN is_wildcard AND characters < length(name) THEN labels + 1
                         WHEN is_plain THEN labels END))"""
        return stored(
            skew_aware_left_join(host_suffixes, entries, ["ending"])
            .groupBy(F.xxhash64("name").alias("site"))
            .agg(F.expr(suffix_labels_sql).alias("suffix_labels"))
            .filter("suffix_labels IS NOT NULL")
        )


def _explode_host_suffixes(
    df: DataFrame, host_col: str, max_labels: int | None
) -> DataFrame:
    """Explode each host into one row per suffix of up to ``max_labels`` labels.

    Adds the suffix's digest (``ending``), label count (``labels``) and length (``characters``).
    """
    n_suffixes = F.least(urls.label_count(F.col(host_col)), F.lit(max_labels or 1))
    suffix = urls.last_labels(F.col(host_col), F.col("labels"))
    exploded = df.withColumn("labels", F.explode(F.sequence(F.lit(1), n_suffixes)))
    return exploded.withColumns(
        {"ending": _digest(suffix), "characters": F.length(suffix)}
    )


def _digest(host: Column | str, path: Column | str | None = None) -> Column:
    """Return a 128-bit hash of a host and optional path. Neither can contain the ``?`` delimiter."""
    text = host if path is None else F.concat(host, F.lit("?"), path)
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))
