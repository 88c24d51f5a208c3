"""HyperLogLog sketches: bounded-size approximate distinct counts that can be stored and merged."""

from __future__ import annotations


def hll_sketch(value: str, precision: int) -> str:
    """Build a SQL aggregate that sketches non-null ``value`` using ``2^precision`` registers.

    The standard error is about ``1.04 / sqrt(2^precision)``. Small sets take little space and their
    counts are nearly exact.
    """
    return f"hll_sketch_agg({value}, {precision})"


def estimate_cardinality(sketch: str) -> str:
    """Build SQL that estimates a sketch's distinct count, or returns 0 for a null sketch.

    An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself
    discards that history, so the estimate depends only on the set of values.
    """
    return f"coalesce(hll_sketch_estimate(hll_union({sketch}, {sketch})), 0)"
