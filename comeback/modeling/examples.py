"""Feature matrix schema: ``snapshot_id``, ``user_id``, ``label`` and numeric features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.expressions import quoted
from comeback.timeline import SNAPSHOT_USER

ID_AND_LABEL_COLUMNS = (*SNAPSHOT_USER, "label")

# Matches rows that can be used for training. All other rows are only scored.
IS_LABELLED = "(label IS NOT NULL AND label IN (0, 1))"


def feature_names(df: DataFrame) -> list[str]:
    """Return all column names except the IDs and the label."""
    return [column for column in df.columns if column not in ID_AND_LABEL_COLUMNS]


def feature_values(features: Sequence[str]) -> Column:
    """Return the features as an array of doubles, replacing null, NaN and infinity with 0."""
    cast_exprs = (f"double({quoted(name)})" for name in features)
    finite_exprs = (
        f"if(abs({expr}) < double('inf'), {expr}, 0D)" for expr in cast_exprs
    )
    return F.expr(f"cast(array({', '.join(finite_exprs)}) AS array<double>)")


def feature_vector(features: Sequence[str]) -> Column:
    """Return ``feature_values`` as a Spark ML vector."""
    return array_to_vector(feature_values(features))
