"""A trained gradient-boosted tree model and the features it was trained on."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.modeling.examples import feature_values
from comeback.modeling.trees import TreeEnsemble
from comeback.sources import files

# A saved model consists of a directory of tree nodes and a JSON metadata file.
TREES_FOLDER = "trees"
MODEL_RECORD = "model.json"


def to_probability(margin_col: str) -> Column:
    return 1 / (1 + F.exp(-F.col(margin_col)))


@dataclass(frozen=True)
class Booster:
    """A gradient-boosted binary classifier.

    A row's margin (the log-odds of label 1) is ``intercept`` plus the ensemble's prediction, with
    each tree scaled by ``learning_rate``. ``features`` lists the feature names in vector order.
    """

    ensemble: TreeEnsemble
    learning_rate: float
    intercept: float
    features: tuple[str, ...]

    @property
    def rounds(self) -> int:
        return len(self.ensemble)

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the probability of label 1 to a batch or streaming DataFrame with feature columns."""
        vector = feature_values(self.features).alias("features")
        vectors_df = df.drop(output_col).select(F.struct("*").alias("_example"), vector)
        return self.score_vectors(vectors_df, output_col).select(
            "_example.*", output_col
        )

    def score_vectors(
        self, df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Score rows that already have a ``features`` column, as an array or a Spark ML vector."""
        return self.with_margin(df, output_col).withColumn(
            output_col, to_probability(output_col)
        )

    def with_margin(self, df: DataFrame, output_col: str = "margin") -> DataFrame:
        values = F.col("features")
        if isinstance(df.schema["features"].dataType, VectorUDT):
            values = vector_to_array(values)
        return df.withColumn(
            output_col, self.ensemble.margin(F.lit(self.intercept), values)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.ensemble.save(spark, f"{folder}/{TREES_FOLDER}")
        metadata = {
            key: getattr(self, key)
            for key in ("learning_rate", "intercept", "features")
        }
        files.write_json(spark, f"{folder}/{MODEL_RECORD}", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Booster:
        metadata = files.read_json(spark, f"{folder}/{MODEL_RECORD}")
        metadata["features"] = tuple(metadata["features"])
        ensemble = TreeEnsemble.load(
            spark, f"{folder}/{TREES_FOLDER}", metadata["learning_rate"]
        )
        return cls(ensemble, **metadata)
