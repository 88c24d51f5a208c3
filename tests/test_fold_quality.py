"""Tests that fold models are evaluated in few passes and only on out-of-sample rows."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from comeback.modeling import blocks
from comeback.modeling.boosting import BoostingSettings

SETTINGS = BoostingSettings(0.3, max_depth=1, min_leaf_rows=5)


def test_model_scores_only_its_validation_fold_and_holdout():
    columns = {
        "features": [[0.0], [1.0], [2.0]],
        "fold": [0, 1, None],
        "label": [0, 1, 1],
    }
    batch = pa.record_batch(columns | {"is_holdout": [False, False, True]})
    stump = [(0, 0, 1.5, 1, 2)], np.array([0.0, -1.0, 1.0])
    scored_batches = blocks.predict_out_of_sample_margins(
        [batch[:0], batch], [(0, 10.0, [stump]), (1, 20.0, [stump])]
    )
    assert [scored["margin"].to_pylist() for scored in scored_batches] == [
        [9, 11],
        [19, 21],
    ]
