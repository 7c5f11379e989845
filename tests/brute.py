"""Plain-Python definitions of the indicators, one window at a time.

Written independently of the library as the test's source of truth: for each
row, take the last n = min(100, rows so far) candles and evaluate every
indicator on that list with simple loops.
"""

from __future__ import annotations

import math

NAN = float("nan")


def _mean(xs):
    return sum(xs) / len(xs)


def _ema(xs, p):
    e = _mean(xs[:p])
    for x in xs[p:]:
        e = e + 2.0 / (p + 1) * (x - e)
    return e


def _wilder(xs, p):
    m = _mean(xs[:p])
    for x in xs[p:]:
        m = (m * (p - 1) + x) / p
    return m


def _ema_path(xs, p):
    out = [None] * len(xs)
    if len(xs) < p:
        return out
    e = _mean(xs[:p])
    out[p - 1] = e
    for i in range(p, len(xs)):
        e = e + 2.0 / (p + 1) * (xs[i] - e)
        out[i] = e
    return out


def _clean(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    return x


def window_indicators(rows):
    """rows: list of (h, l, c, v) floats (NaN for missing), oldest first.
    Returns a dict of the 21 indicators for the last row."""
    n = len(rows)
    out = {}
    h = [r[0] for r in rows]
    lo = [r[1] for r in rows]
    c = [r[2] for r in rows]
    v = [r[3] for r in rows]
    for p in (7, 14, 21, 50):
        out[f"sma_{p}"] = _mean(c[-p:]) if n >= p else None
        out[f"ema_{p}"] = _ema(c, p) if n >= p else None
    diffs = [c[i] - c[i - 1] for i in range(1, n)]
    gains = [NAN if math.isnan(d) else max(d, 0.0) for d in diffs]
    losses = [NAN if math.isnan(d) else max(-d, 0.0) for d in diffs]
    for p in (7, 14, 21):
        if n >= p + 1:
            g, l_ = _wilder(gains, p), _wilder(losses, p)
            out[f"rsi_{p}"] = None if g + l_ == 0 else 100.0 * g / (g + l_)
        else:
            out[f"rsi_{p}"] = None
    e12, e26 = _ema_path(c, 12), _ema_path(c, 26)
    macd_series = [e12[i] - e26[i] for i in range(25, n)] if n >= 26 else []
    out["macd"] = macd_series[-1] if n >= 26 else None
    sig = _ema(macd_series, 9) if n >= 34 else None
    out["macd_signal"] = sig
    out["macd_hist"] = out["macd"] - sig if sig is not None else None
    if n >= 20:
        last = c[-20:]
        mid = _mean(last)
        sd = math.sqrt(sum((x - mid) ** 2 for x in last) / 20)
        out["bb_upper"], out["bb_middle"], out["bb_lower"] = mid + 2 * sd, mid, mid - 2 * sd
    else:
        out["bb_upper"] = out["bb_middle"] = out["bb_lower"] = None

    def raw_at(i):
        hs, ls = h[i - 13:i + 1], lo[i - 13:i + 1]
        if any(math.isnan(x) for x in hs + ls) or math.isnan(c[i]):
            return NAN
        hh, ll = max(hs), min(ls)
        return 0.0 if hh == ll else 100.0 * (c[i] - ll) / (hh - ll)

    def k_at(i):
        return _mean([raw_at(j) for j in (i - 2, i - 1, i)])

    out["stoch_k"] = k_at(n - 1) if n >= 16 else None
    out["stoch_d"] = _mean([k_at(j) for j in (n - 3, n - 2, n - 1)]) if n >= 18 else None
    trs = []
    for i in range(n):
        if i == 0:
            trs.append(h[0] - lo[0])
        else:
            parts = [h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])]
            trs.append(NAN if any(math.isnan(x) for x in parts) else max(parts))
    out["atr_14"] = _wilder(trs, 14) if n >= 14 else None
    obv = v[0]
    for i in range(1, n):
        d = c[i] - c[i - 1]
        sign = NAN if math.isnan(d) else (1.0 if d > 0 else (-1.0 if d < 0 else 0.0))
        obv += sign * v[i]
    out["obv"] = obv
    if n < 2:
        out = {k: None for k in out}
    return {k: _clean(x) for k, x in out.items()}


def indicator_table(candles_by_pair, max_candles=100):
    """candles_by_pair: {pair: [(ws, h, l, c, v), ...]}; returns {(pair, ws): dict}."""
    result = {}
    for pair, rows in candles_by_pair.items():
        rows = sorted(rows)
        vals = [tuple(NAN if x is None else float(x) for x in r[1:]) for r in rows]
        for i, r in enumerate(rows):
            window = vals[max(0, i - max_candles + 1):i + 1]
            result[(pair, r[0])] = window_indicators(window)
    return result
