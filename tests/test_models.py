"""Boosted trees, ensembles, the registry and inference. All rows are made up for the test."""

from __future__ import annotations

import json

import numpy as np
import pytest
from tickflow.operators import features as X
from tickflow.operators import indicators as I
from tickflow.plans.market import clean_trades

FEATURES = ["close", "a"]
START = 1_700_000_000_000


def frame(spark, pairs=("AUSDT", "BUSD"), n=80):
    make, rows = np.random.default_rng(3), []
    for p, pair in enumerate(pairs):
        for i in range(n):
            close, a = 100.0 * 10**p + make.normal(), make.normal()
            rows.append((pair, START + i * 60_000, i, n, "train" if i < n * 0.8 else "test", close, a, close + (2.0 if a > 0 else -1.0) * 10**p))
    return spark.createDataFrame(rows, "pair string, window_start_ms long, row_idx long, n_rows long, split string, close double, a double, target double")


def test_features_are_selected_reported_and_required(spark, caplog):
    rows = frame(spark)
    assert X.select_features(rows, ["a", "gone", "a", "close"]) == ["a", "close"] and "gone" in caplog.text
    with pytest.raises(ValueError, match="gone"):
        X.training_frame(rows, ["a"], required=["close", "gone"])
    kept = X.training_frame(rows.drop("split", "row_idx", "n_rows"), ["a", "gone"])
    assert kept.columns == ["pair", "window_start_ms", "close", "a", "target", "split", "row_idx", "n_rows"] and kept.count() == 160
    assert len(X.default_features(time=False)) == 21 and len(X.default_features(social=True)) == 21 + 10 + 14
