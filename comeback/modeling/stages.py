"""Boosted trees and the exact AUC as Spark ML stages, for ``Pipeline`` and ``CrossValidator``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import asdict, fields
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasProbabilityCol,
    HasSeed,
    HasValidationIndicatorCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.concurrency import map_concurrently
from comeback.modeling.booster import Booster
from comeback.modeling.boosting import (
    DEFAULT_BOOSTING,
    BoostingSettings,
    StagedRows,
    fit_rounds,
    staged,
)
from comeback.modeling.early_stopping import fit_until_auc_stalls
from comeback.modeling.metrics import exact_auc
from comeback.modeling.tuning import CHANCE_AUC
from comeback.timeline import SNAPSHOT_USER

_FLOAT = TypeConverters.toFloat
_INT = TypeConverters.toInt
_NAMES = TypeConverters.toListString


class _BoostingParams(
    HasInputCols, HasLabelCol, HasProbabilityCol, HasValidationIndicatorCol, HasSeed
):
    """Standard Spark ML column params, plus a param named after each ``BoostingSettings`` field."""

    keyCols = Param(
        Params._dummy(), "keyCols", "columns whose hash draws a row's bags", _NAMES
    )
    learning_rate = Param(
        Params._dummy(), "learning_rate", "share of a Newton step", _FLOAT
    )
    max_depth = Param(
        Params._dummy(), "max_depth", "most splits from root to leaf", _INT
    )
    min_leaf_rows = Param(
        Params._dummy(), "min_leaf_rows", "fewest rows of a leaf", _INT
    )
    feature_fraction = Param(
        Params._dummy(), "feature_fraction", "features per node", _FLOAT
    )
    row_fraction = Param(
        Params._dummy(), "row_fraction", "chance of being in a bag", _FLOAT
    )
    bagging_freq = Param(
        Params._dummy(), "bagging_freq", "rounds per bag; 0: no bags", _INT
    )
    min_split_gain = Param(
        Params._dummy(), "min_split_gain", "least gain of a split", _FLOAT
    )
    max_bins = Param(
        Params._dummy(), "max_bins", "most ranges of a feature's values", _INT
    )
    max_rounds = Param(Params._dummy(), "max_rounds", "most trees", _INT)
    patience = Param(
        Params._dummy(), "patience", "trees without gain before stopping", _INT
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(keyCols=list(SNAPSHOT_USER), **asdict(DEFAULT_BOOSTING))

    def boosting_settings(self) -> BoostingSettings:
        names = (field.name for field in fields(BoostingSettings))
        return BoostingSettings(**{name: self.getOrDefault(name) for name in names})


class BoostedTreesClassifier(
    Estimator, _BoostingParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits boosted trees on the numeric ``inputCols`` of the rows labelled 0 or 1.

    If ``validationIndicatorCol`` is set, the AUC of the flagged rows is used for early stopping.
    Otherwise ``max_rounds`` must be set, and exactly that many trees are trained.
    """

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        with self._staged(dataset) as data:
            return self._fit_staged(data)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict[Param, Any]]
    ) -> Iterator[tuple[int, BoostedTreesModel]]:
        """Fit the candidates concurrently. Those that use the same columns share staged rows."""
        candidates = [self.copy(params) for params in paramMaps]
        with ExitStack() as stack:
            by_columns = {c._columns(): c for c in candidates}
            data = {
                key: stack.enter_context(c._staged(dataset))
                for key, c in by_columns.items()
            }

            def fit(candidate: BoostedTreesClassifier) -> BoostedTreesModel:
                return candidate._fit_staged(data[candidate._columns()])

            return enumerate(map_concurrently(dataset.sparkSession, fit, candidates))

    def _columns(self) -> tuple[tuple[str, ...], tuple[str, ...], str, str | None]:
        """Return the feature, key, label and validation columns, which fully determine staging."""
        early_stopping = self.isSet(self.validationIndicatorCol)
        if not early_stopping and not self.isSet(self.max_rounds):
            raise ValueError(
                "set validationIndicatorCol to stop early, or else max_rounds"
            )
        validation_col = self.getValidationIndicatorCol() if early_stopping else None
        keys = self.getOrDefault(self.keyCols)
        return (
            tuple(self.getInputCols()),
            tuple(keys),
            self.getLabelCol(),
            validation_col,
        )

    def _staged(self, dataset: DataFrame) -> AbstractContextManager[StagedRows]:
        features, keys, label, validation_col = self._columns()
        is_validation = (
            F.lit(False) if validation_col is None else F.col(validation_col)
        )
        extra_cols = [is_validation.eqNullSafe(True).alias("is_validation")]
        return staged(
            dataset.filter(F.col(label).isin(0, 1)), features, extra_cols, keys, label
        )

    def _fit_staged(self, data: StagedRows) -> BoostedTreesModel:
        settings = self.boosting_settings()
        if self.isSet(self.validationIndicatorCol):
            booster, _ = fit_until_auc_stalls(data, F.col("is_validation"), settings)
        else:
            booster = fit_rounds(data, F.lit(True), settings, settings.max_rounds)
        return self._copyValues(BoostedTreesModel(booster))


class BoostedTreesModel(Model, _BoostingParams, MLReadable, MLWritable):
    """Adds ``probabilityCol``, P(label = 1) as a double, to a batch or streaming DataFrame."""

    def __init__(self, booster: Booster | None = None) -> None:
        super().__init__()
        self.booster = booster

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.booster.score(dataset, self.getProbabilityCol())

    def write(self) -> _ModelWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.booster.save(self.sparkSession, path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> BoostedTreesModel:
        model = super().load(path)
        model.booster = Booster.load(self.sparkSession, path)
        return model


class ExactAucEvaluator(
    Evaluator,
    HasLabelCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Computes the AUC without binning, counting ties as half. Returns 0.5 if a class is absent."""

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float:
        scores = dataset.select(
            self.getLabelCol(), self.getProbabilityCol(), F.lit(True)
        )
        result = exact_auc(
            scores.toDF("label", "probability", "whole"), ["whole"]
        ).first()
        return CHANCE_AUC if result is None or result.auc is None else result.auc
