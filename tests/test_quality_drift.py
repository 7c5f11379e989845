"""Validation, outliers and drift statistics on small samples built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from tickflow.operators import quality as Q


def test_iqr_bounds_and_outliers(spark):
    df = spark.createDataFrame([(float(x),) for x in (10, 11, 12, 13, 14, 100)] + [(None,), (float("nan"),)],
                               "values double")
    (b,) = Q.iqr_bounds(df, ["values"]).collect()
    assert (b.n, b.q1, b.q3) == (6, 11.25, 13.75)
    flags = Q.outlier_flags(df, Q.iqr_bounds(df, ["values"]), ["values"]).collect()
    assert sorted(r["values"] for r in flags if r.values_outlier) == [100.0]
    # The filter also drops the null and NaN rows; none of the rest is an outlier.
    kept = Q.remove_outliers(df.filter("values < 100"), ["values"]).count()
    assert kept == 5


def test_approximate_bounds_are_close(spark):
    df = spark.range(20000).selectExpr("cast(id as double) as x")
    (b,) = Q.iqr_bounds(df, ["x"], approx_accuracy=10000).collect()
    assert abs(b.q1 - 4999.75) <= 0.001 * 20000 and abs(b.q3 - 14999.25) <= 0.001 * 20000


def test_ohlcv_rules_effective_and_strict(spark):
    rows = [("P", -100.0, 10.0, 5.0, 8.0, 1.0, 0, 60),          # open negative
            ("P", 8.0, 9.0, 7.0, 12.0, 1.0, 60000, 60),          # high < close: strict only
            ("P", 10.0, 12.0, 8.0, float("nan"), None, 120000, 60)]  # missing close and volume
    df = spark.createDataFrame(rows, "pair string, open double, high double, low double, close double, "
                                     "volume double, window_start_ms bigint, candle_seconds int")
    got = {r.window_start_ms: r for r in Q.check_ohlcv(df).collect()}
    assert got[0].violations == ["open_pos", "low_le_open"] and not got[0].valid
    assert got[60000].violations == [] and got[60000].strict_violations == ["high_ge_close"]
    assert got[120000].violations == ["close_pos", "volume_nonneg"]
    (s,) = Q.schema_validation(Q.check_ohlcv(df)).collect()
    assert (s.total_rows, s.invalid_rows) == (3, 2)
    assert s.first_errors == ["P@0: open_pos", "P@120000: close_pos"]


def test_price_ranges_count_violations_not_rows(spark):
    rows = [(-1.0, -1.0, 2e9, float("nan")), (1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "open double, high double, low double, close double")
    got = {r.column: r for r in Q.price_ranges(df).collect()}
    assert got["open"].below_min == 1 and got["low"].above_max == 1 and got["close"].above_max == 0
    assert got["open"].invalid_rows == 2 and got["open"].valid_rows == 0


def _ks_numpy(a, b):
    xs = np.sort(np.concatenate([a, b]))
    fa = np.searchsorted(np.sort(a), xs, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), xs, side="right") / len(b)
    return float(np.max(np.abs(fa - fb)))


def _wasserstein_numpy(a, b):
    xs = np.sort(np.concatenate([a, b]))
    fa = np.searchsorted(np.sort(a), xs[:-1], side="right") / len(a)
    fb = np.searchsorted(np.sort(b), xs[:-1], side="right") / len(b)
    return float(np.sum(np.abs(fa - fb) * np.diff(xs)))


def _kolmogorov_sf(lam):
    return 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 200))


@pytest.mark.parametrize("n", [1, 2, 7, 4001])
def test_exact_quantiles_equal_numpy(spark, n):
    from tickflow.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(n)
    vals = np.round(rng.normal(0, 100, n), 1)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,), (float("nan"),)], "x double")
    got = exact_quantiles(df, ["x"], [0.25, 0.75])["x"]
    assert got["n"] == n
    for p in (0.25, 0.75):
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


def test_quantiles_of_a_column_that_mostly_holds_one_value(spark):
    from tickflow.operators.quantiles import exact_quantiles

    values = [0.0] * 700 + [float(i) for i in range(1, 302)]
    rows = spark.createDataFrame([(v,) for v in values], "x double").repartition(4)
    got = exact_quantiles(rows, ["x"], [0.25, 0.7, 0.75])["x"]
    assert got["n"] == 1001
    assert [got[p] for p in (0.25, 0.7, 0.75)] == [0.0, 1.0, 51.0]
