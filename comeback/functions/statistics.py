"""Summary statistics of a series, as SQL aggregates.

``std`` is the sample standard deviation. ``skew`` and ``kurt`` are the bias-corrected sample
skewness and excess kurtosis; Spark's built-in functions return the population values. They are null
for fewer than 2, 3 and 4 values respectively, and exactly 0 for a constant series.
"""

from __future__ import annotations

from comeback.functions.expressions import Expressions

SHAPE_STATS = ("mean", "std", "skew", "kurt")
RANGE_AND_SHAPE_STATS = ("max", "min", *SHAPE_STATS)

# Results below this magnitude are floating-point error and are treated as zero.
NOISE_FLOOR = 1e-9


def zero_if_negligible(value: str) -> str:
    """Build SQL that returns ``value``, or 0 if its magnitude is below ``NOISE_FLOOR``.

    The lambda binds the value so it is evaluated once. It also excludes long expressions from
    whole-stage codegen, whose single output method would exceed the JVM's compilation size limit.
    """
    return f"transform(array({value}), x -> if(abs(x) < {NOISE_FLOOR}D, 0D, x))[0]"


def describe(value: str, order_by: str) -> Expressions:
    """Return statistics of non-null ``value``; ``last`` is the one with the largest ``order_by``.

    Spark's central moments are numerically stable and mergeable, so groups can be any size. They
    cost more per row than ``describe_offsets``, but need no centering.
    """
    n = f"double(count({value}))"
    summary = _build_summary_stats(
        n=n,
        greatest=f"max({value})",
        least=f"min({value})",
        mean=f"try_divide(sum({value}), {n})",
        std=f"stddev_samp({value})",
        skewness=f"skewness({value})",
        kurtosis=f"kurtosis({value})",
    )
    return summary | {"last": last_non_null(value, order_by)}


def describe_offsets(
    offset: str,
    *,
    count: str,
    total: str,
    greatest: str,
    least: str,
    weight: str | None = None,
) -> Expressions:
    """Return statistics of ``count`` values from the first four power sums of ``offset``.

    ``offset`` is a double: the value minus a center that is constant per group and lies within the
    group's range. Centering keeps the sums small and preserves precision for large, nearly equal
    values. A row may represent ``weight`` equal values, and values equal to the center need no row.
    """
    n = f"double({count})"
    factors = [weight] if weight else []
    s1, s2, s3, s4 = (
        f"sum({' * '.join(factors + [offset] * k)})" for k in (1, 2, 3, 4)
    )
    # The k-th central moment times n^k. This form is exact for small integers.
    m2 = f"({n} * {s2} - {s1} * {s1})"
    m3 = f"({n} * {n} * {s3} - {s1} * (3D * {n} * {s2} - 2D * {s1} * {s1}))"
    m4 = (
        f"({n} * {n} * ({n} * {s4} - 4D * {s1} * {s3})"
        f" + {s1} * {s1} * (6D * {n} * {s2} - 3D * {s1} * {s1}))"
    )
    return _build_summary_stats(
        n=n,
        greatest=greatest,
        least=least,
        mean=f"try_divide({total}, {n})",
        std=f"sqrt(try_divide({m2}, {n} * ({n} - 1D)))",
        skewness=f"{m3} / ({m2} * sqrt({m2}))",
        kurtosis=f"({m4} / pow({m2}, 2D) - 3D)",
    )


def describe_centered(value: str, offset: str) -> Expressions:
    """Apply ``describe_offsets`` with one observation per non-null ``value``."""
    return describe_offsets(
        offset,
        count=f"count({value})",
        total=f"sum({value})",
        greatest=f"max({value})",
        least=f"min({value})",
    )


def last_non_null(value: str, order_by: str) -> str:
    """Build a SQL aggregate for the non-null ``value`` with the largest ``order_by``."""
    return f"max_by({value}, if({value} IS NULL, NULL, {order_by}))"


def _build_summary_stats(
    *,
    n: str,
    greatest: str,
    least: str,
    mean: str,
    std: str,
    skewness: str,
    kurtosis: str,
) -> Expressions:
    def guard_statistic(min_count: int, statistic: str) -> str:
        return (
            f"if({n} < {min_count}D, NULL, if({greatest} = {least}, 0D, {statistic}))"
        )

    skew = f"{skewness} * sqrt({n} * ({n} - 1D)) / ({n} - 2D)"
    kurt = f"(({n} + 1D) * {kurtosis} + 6D) * ({n} - 1D) / (({n} - 2D) * ({n} - 3D))"
    return {
        "max": greatest,
        "min": least,
        "mean": mean,
        "std": guard_statistic(2, std),
        "kurt": guard_statistic(4, zero_if_negligible(kurt)),
        "skew": guard_statistic(3, zero_if_negligible(skew)),
    }
