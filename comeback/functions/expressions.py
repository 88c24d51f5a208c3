"""Represent features as ``{column name: SQL expression}``, so feature families merge with ``|``.

A feature matrix has hundreds of columns. Parsing one string per column takes milliseconds, whereas
building the same expression trees from ``Column`` operators takes seconds of JVM calls.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Expressions = dict[str, str]


def apply_name_template(
    template: str, expressions: Expressions, subset: Iterable[str] | None = None
) -> Expressions:
    """Rename expressions using ``template``; ``subset`` optionally selects and orders them."""
    names = expressions if subset is None else subset
    return {template.format(name): expressions[name] for name in names}


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_select_exprs(expressions: Expressions) -> list[str]:
    """Convert expressions to aliased SQL strings for ``selectExpr``."""
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]


def columns(expressions: Expressions) -> list[Column]:
    """Convert expressions to aliased ``Column`` objects for ``agg``."""
    return [F.expr(sql) for sql in to_select_exprs(expressions)]


def stack(rows: Sequence[Mapping[str, object]]) -> str:
    """Build a SQL generator that unpivots one row into ``rows``, which must share their columns."""
    names = list(rows[0])
    values = ", ".join(str(row[name]) for row in rows for name in names)
    return f"stack({len(rows)}, {values}) AS ({', '.join(map(quoted, names))})"
