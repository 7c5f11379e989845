"""Vectorised indicator kernel over one ordered run of a pair's candles.

``compute`` takes the high, low, close and volume of consecutive candles of
one pair (oldest first) and, for every position, the candle's 0-based index in
the pair's whole history. For each position r it computes the indicators over
the window of the last n = min(max_candles, index + 1) candles, as long as
that window lies inside the arrays (otherwise NaN). Missing inputs must be
NaN; they propagate. Results may hold NaN or infinities, which callers turn
into nulls.

The recurrences are folds over each window. Instead of a Python loop per row, the
fold takes the k-th candle of every window at the same time, so the cost is
max_candles vectorised steps per batch of rows. The k-th candles of full windows
are a slice of the input; only the pair's first rows, with shorter windows, need
their candles picked one by one.

The Spark jobs call this kernel inside ``applyInArrow`` (batch, one task per
pair chunk with its halo) and ``applyInPandasWithState`` (stream, on the
per-pair state of the last candles).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def _rolling(x: np.ndarray, p: int, fn) -> np.ndarray:
    out = np.full(len(x), np.nan)
    if len(x) >= p:
        out[p - 1:] = fn(sliding_window_view(x, p), axis=1)
    return out


def compute(h, l, c, v, index, config) -> dict[str, np.ndarray]:
    """Indicator arrays named as the table columns (see IndicatorConfig)."""
    h, l, c, v = (np.asarray(a, dtype="float64") for a in (h, l, c, v))
    index = np.asarray(index, dtype="int64")
    rows = len(c)
    m = config.max_candles
    n = np.minimum(m, index + 1)
    pos = np.arange(rows)
    inside = n <= pos + 1
    out: dict[str, np.ndarray] = {}
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        for p in config.sma:
            out[f"sma_{p}"] = np.where(n >= p, _rolling(c, p, np.mean), np.nan)
        if config.bbands:
            p, k = config.bbands
            mid = _rolling(c, p, np.mean)
            sd = _rolling(c, p, lambda w, axis: np.std(w, axis=axis, ddof=config.bbands_ddof))
            ok = n >= p
            out["bb_upper"] = np.where(ok, mid + k * sd, np.nan)
            out["bb_middle"] = np.where(ok, mid, np.nan)
            out["bb_lower"] = np.where(ok, mid - k * sd, np.nan)
        if config.stochastic:
            kp, sp = config.stochastic
            hh = _rolling(h, kp, np.max)
            ll = _rolling(l, kp, np.min)
            raw = np.where(hh == ll, 0.0, 100.0 * (c - ll) / (hh - ll))
            raw = np.where(np.isnan(c) | np.isnan(hh) | np.isnan(ll), np.nan, raw)
            k_line = _rolling(raw, sp, np.mean)
            d_line = _rolling(k_line, sp, np.mean)
            out["stoch_k"] = np.where(n >= kp + sp - 1, k_line, np.nan)
            out["stoch_d"] = np.where(n >= kp + 2 * sp - 2, d_line, np.nan)
        out.update(_folds(h, l, c, v, n, inside, config))
        for name in out:
            out[name] = np.where(inside & (n >= 2), out[name], np.nan)
    return out


def _folds(h, l, c, v, n, inside, config) -> dict[str, np.ndarray]:
    m, before = config.max_candles, np.append(np.nan, c[:-1])[: len(c)]
    change = c - before
    missing = np.isnan(change)
    ranges = np.fmax(np.fmax(h - l, np.abs(h - before)), np.abs(l - before))
    steps = {
        "close": c, "first_range": h - l, "first_volume": v, "volume": np.sign(change) * v,
        "gain": np.where(missing, np.nan, np.maximum(change, 0.0)), "loss": np.where(missing, np.nan, np.maximum(-change, 0.0)),
        "range": np.where(np.isnan(h) | np.isnan(l) | np.isnan(before), np.nan, ranges),
    }
    full = (n == m) & inside
    first = int(np.argmax(full)) if full.any() else len(c)
    start = np.maximum(np.arange(first) - n[:first] + 1, 0)
    short = lambda name, k: steps[name][np.minimum(start + k, len(c) - 1)]
    whole = lambda name, k: steps[name][first - m + 1 + k : len(c) - m + 1 + k]
    parts = [_fold(whole, n[first:], config)] if first < len(c) else []
    if inside[:first].any() or not parts:
        parts.insert(0, _fold(short, n[:first], config))
    elif first:  # only candles that later windows look back on
        parts.insert(0, dict.fromkeys(config.columns(), np.full(first, np.nan)))
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[-1]}


def _fold(take, n, config) -> dict[str, np.ndarray]:
    """Fold windows of ``n`` candles; ``take(name, k)`` gives a value of the k-th candle of each."""
    rows = len(n)
    m = config.max_candles
    every = rows > 0 and n.min() == m
    zeros = np.zeros(rows)
    emas = sorted(set(config.ema) | (set(config.macd[:2]) if config.macd else set()))
    ema_s = {p: zeros.copy() for p in emas}
    ema_e = {p: np.full(rows, np.nan) for p in emas}
    sig_s, sig_e = zeros.copy(), np.full(rows, np.nan)
    gs = {p: zeros.copy() for p in config.rsi}
    ls = {p: zeros.copy() for p in config.rsi}
    g = {p: np.full(rows, np.nan) for p in config.rsi}
    lo = {p: np.full(rows, np.nan) for p in config.rsi}
    atr_s, atr_m = zeros.copy(), np.full(rows, np.nan)
    obv = zeros.copy()
    where = (lambda _, new, old: new) if every else np.where
    for k in range(m):
        act = k < n
        x = take("close", k)
        for p in emas:
            alpha = 2.0 / (p + 1)
            if k < p:
                ema_s[p] = where(act, ema_s[p] + x, ema_s[p])
            if k == p - 1:
                ema_e[p] = where(act, ema_s[p] / p, ema_e[p])
            elif k >= p:
                ema_e[p] = where(act, ema_e[p] + alpha * (x - ema_e[p]), ema_e[p])
        if config.macd:
            fast, slow, sig = config.macd
            j = k - (slow - 1)
            if j >= 0:
                md = ema_e[fast] - ema_e[slow]
                if j < sig:
                    sig_s = where(act, sig_s + md, sig_s)
                if j == sig - 1:
                    sig_e = where(act, sig_s / sig, sig_e)
                elif j >= sig:
                    sig_e = where(act, sig_e + (2.0 / (sig + 1)) * (md - sig_e), sig_e)
        if k >= 1 and config.rsi:
            gain, loss = take("gain", k), take("loss", k)
            j = k - 1
            for p in config.rsi:
                if j < p:
                    gs[p] = where(act, gs[p] + gain, gs[p])
                    ls[p] = where(act, ls[p] + loss, ls[p])
                if j == p - 1:
                    g[p] = where(act, gs[p] / p, g[p])
                    lo[p] = where(act, ls[p] / p, lo[p])
                elif j >= p:
                    g[p] = where(act, (g[p] * (p - 1) + gain) / p, g[p])
                    lo[p] = where(act, (lo[p] * (p - 1) + loss) / p, lo[p])
        if config.atr:
            p = config.atr
            tr = take("range" if k else "first_range", k)
            if k < p:
                atr_s = where(act, atr_s + tr, atr_s)
            if k == p - 1:
                atr_m = where(act, atr_s / p, atr_m)
            elif k >= p:
                atr_m = where(act, (atr_m * (p - 1) + tr) / p, atr_m)
        if config.obv:
            obv = where(act, obv + take("volume", k) if k else take("first_volume", k), obv)
    out: dict[str, np.ndarray] = {}
    for p in config.ema:
        out[f"ema_{p}"] = np.where(n >= p, ema_e[p], np.nan)
    for p in config.rsi:
        total = g[p] + lo[p]
        out[f"rsi_{p}"] = np.where((n >= p + 1) & (total != 0), 100.0 * g[p] / total, np.nan)
    if config.macd:
        fast, slow, sig = config.macd
        md = ema_e[fast] - ema_e[slow]
        out["macd"] = np.where(n >= slow, md, np.nan)
        out["macd_signal"] = np.where(n >= slow + sig - 1, sig_e, np.nan)
        out["macd_hist"] = np.where(n >= slow + sig - 1, md - sig_e, np.nan)
    if config.atr:
        out[f"atr_{config.atr}"] = np.where(n >= config.atr, atr_m, np.nan)
    if config.obv:
        out["obv"] = obv
    return out
