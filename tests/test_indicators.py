"""Indicator job against plain-Python loops, on small candle series built here."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pytest

from brute import indicator_table
from tickflow.functions import indicator_kernel as kernel
from tickflow.operators import indicators as I

STEP = 60_000
START = 1_700_000_000_000


def _series(pair, n, seed, gaps=()):
    rnd = random.Random(seed)
    price = 100.0 + seed
    rows = []
    ws = START
    for i in range(n):
        price *= 1 + rnd.uniform(-0.01, 0.01)
        o = price * (1 + rnd.uniform(-0.002, 0.002))
        h = max(o, price) * (1 + rnd.uniform(0, 0.003))
        lo = min(o, price) * (1 - rnd.uniform(0, 0.003))
        v = rnd.uniform(1, 100)
        ws += STEP * (3 if i % 17 == 0 else 1)
        rows.append([pair, o, h, lo, price, v, ws, ws + STEP, 60])
    for i, col in gaps:
        rows[i][col] = None if col % 2 else float("nan")
    return rows


@pytest.fixture(scope="module")
def candles(spark):
    rows = (
        _series("HOTUSDT", 330, 1, gaps=[(120, 4), (121, 3), (250, 5), (251, 2)])
        + _series("ABCUSDT", 101, 2)
        + _series("XYZUSD", 1, 3)
        + _series("FLATUSDT", 40, 4)
    )
    for r in rows:
        if r[0] == "FLATUSDT":
            r[1:6] = [5.0, 5.0, 5.0, 5.0, 10.0]
    schema = ("pair string, open double, high double, low double, close double, volume double, "
              "window_start_ms bigint, window_end_ms bigint, candle_seconds int")
    return spark.createDataFrame(rows, schema)


def _expected(candles):
    by_pair = {}
    for r in candles.collect():
        by_pair.setdefault(r.pair, []).append((r.window_start_ms, r.high, r.low, r.close, r.volume))
    return indicator_table(by_pair)


def _check(got_rows, expected):
    assert len(got_rows) == len(expected)
    for r in got_rows:
        want = expected[(r.pair, r.window_start_ms)]
        for name, w in want.items():
            g = getattr(r, name)
            if w is None:
                assert g is None, (r.pair, r.window_start_ms, name, g)
            else:
                assert g is not None and math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9), (
                    r.pair, r.window_start_ms, name, g, w)


@pytest.mark.parametrize("engine,chunk_rows", [("kernel", 5000), ("kernel", 120), ("sql", 5000), ("sql", 150)])
def test_indicators_equal_plain_loops(spark, candles, engine, chunk_rows):
    got = I.technical_indicators(candles, engine=engine, chunk_rows=chunk_rows).collect()
    _check(got, _expected(candles))


def test_sma_of_one_to_seven_is_four(spark):
    rows = [["P", float(i), float(i), float(i), float(i), 1.0, START + i * STEP, START + (i + 1) * STEP, 60]
            for i in range(1, 8)]
    df = spark.createDataFrame(rows, "pair string, open double, high double, low double, close double, "
                                     "volume double, window_start_ms bigint, window_end_ms bigint, candle_seconds int")
    last = I.technical_indicators(df).orderBy("window_start_ms").collect()[-1]
    assert last.sma_7 == 4.0
    assert last.sma_14 is None


def test_disabled_indicator_has_no_column(spark, candles):
    cfg = I.IndicatorConfig.from_dict({"macd": {"enabled": False}, "obv": {"enabled": False},
                                       "sma": {"enabled": True, "periods": [7, 14]}})
    cols = I.technical_indicators(candles, cfg).columns
    assert "macd" not in cols and "obv" not in cols and "sma_21" not in cols and "sma_14" in cols


def test_candle_values_pass_through_with_null_and_nan(spark, candles):
    got = {(r.pair, r.window_start_ms): r for r in I.technical_indicators(candles).collect()}
    src = {(r.pair, r.window_start_ms): r for r in candles.collect()}
    for k, s in src.items():
        for c in ("open", "high", "low", "close", "volume"):
            a, b = getattr(got[k], c), getattr(s, c)
            assert (a is None and b is None) or (a is not None and b is not None and (
                (math.isnan(a) and math.isnan(b)) or a == b))


def test_obv_all_time_is_a_running_sum(spark, candles):
    got = {(r.pair, r.window_start_ms): r.obv for r in I.obv_all_time(candles).collect()}
    for pair, rows in {p: sorted(r for r in candles.collect() if r.pair == p) for p in ["ABCUSDT", "HOTUSDT"]}.items():
        rows = sorted(rows, key=lambda r: r.window_start_ms)
        total, broken = 0.0, False
        for i, r in enumerate(rows):
            c, v = r.close, r.volume
            bad = c is None or v is None or math.isnan(c) or math.isnan(v)
            prev = rows[i - 1].close if i else None
            if i and (prev is None or math.isnan(prev)):
                bad = True
            broken = broken or bad
            if not broken:
                total += v if i == 0 else (1 if c > prev else -1 if c < prev else 0) * v
            want = None if broken else total
            g = got[(pair, r.window_start_ms)]
            assert (g is None and want is None) or math.isclose(g, want, rel_tol=1e-9), (pair, i, g, want)


def test_kernel_lays_out_no_matrix_of_windows():
    close = 100 + np.random.default_rng(1).normal(size=20_000).cumsum()
    tracemalloc.start()
    kernel.compute(close + 1, close - 1, close, close, np.arange(len(close)), I.DEFAULT_CONFIG)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < I.DEFAULT_CONFIG.max_candles * close.nbytes
