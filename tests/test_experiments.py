"""Tests for cross-validation reports, hyperparameter searches, early stopping and backtests."""

import json
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from comeback.modeling.early_stopping import track_best_auc
from tests.support import (
    committed,
)


def test_auc_curve_stops_when_patience_is_exhausted():
    curve = track_best_auc([0.5, 0.7, 0.6, 0.8, 0.8, 0.7, 0.9], patience=2)
    assert [point.best_round for point in curve] == [1, 2, 2, 4, 4, 4]
    assert len(track_best_auc([None] * 9, patience=3)) == 4
