"""Bounded-lookback recurrences as one ``aggregate`` fold over a candle array.

Each indicator row carries the array of its last n (at most ``max_candles``)
candles as structs (h, l, c, v), oldest first, with missing values already
turned into NaN so that they propagate. One pass over that array updates a
struct state holding every recurrence at once:

* EMA p: seed = mean of the first p closes, then ``e += 2/(p+1) * (x - e)``;
* RSI p (Wilder): seeds are the means of the first p gains / losses of the
  close differences, then ``(prev * (p-1) + x) / p``;
* MACD: EMA fast - EMA slow along the array, the signal an EMA of that series
  seeded on its first ``signal`` values;
* ATR p: Wilder mean of the true range (first TR = high - low), seeded on the
  first p values;
* OBV: sum of sign(close change) * volume, the first candle counting +volume.

The fold is generated as Spark SQL text (one ``aggregate`` call with a
``named_struct`` state) and parsed once by the JVM, which keeps building the
plan cheap however many recurrences are enabled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FoldSpec:
    """Which recurrences one fold computes."""

    ema: tuple[int, ...] = ()
    rsi: tuple[int, ...] = ()
    macd: tuple[int, int, int] | None = None
    atr: int | None = None
    obv: bool = False


def _d(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


NAN_SQL = "CAST('NaN' AS DOUBLE)"


def _seeded_ema(s: str, e: str, x: str, i: str, p: int) -> tuple[str, str]:
    alpha = 2.0 / (p + 1)
    new_s = f"CASE WHEN {i} < {p} THEN {s} + {x} ELSE {s} END"
    new_e = (f"CASE WHEN {i} = {p - 1} THEN ({s} + {x}) / {_d(p)} "
             f"WHEN {i} >= {p} THEN {e} + {_d(alpha)} * ({x} - {e}) ELSE {e} END")
    return new_s, new_e


def _seeded_wilder(s: str, m: str, x: str, j: str, p: int) -> tuple[str, str]:
    new_s = f"CASE WHEN {j} >= 0 AND {j} < {p} THEN {s} + {x} ELSE {s} END"
    new_m = (f"CASE WHEN {j} = {p - 1} THEN ({s} + {x}) / {_d(p)} "
             f"WHEN {j} >= {p} THEN ({m} * {_d(p - 1)} + {x}) / {_d(p)} ELSE {m} END")
    return new_s, new_m


def fold_fields(spec: FoldSpec) -> list[tuple[str, str, str]]:
    """(name, initial value, update) of every state field, as SQL text.

    Updates read the previous state ``acc`` and the element ``x``.
    """
    fields: list[tuple[str, str, str]] = []
    i, c, h, lo, v, prev = "acc.i", "x.c", "x.h", "x.l", "x.v", "acc.prev"
    emas = sorted(set(spec.ema) | (set(spec.macd[:2]) if spec.macd else set()))
    new_e: dict[int, str] = {}
    for p in emas:
        s_upd, e_upd = _seeded_ema(f"acc.ema{p}_s", f"acc.ema{p}_e", c, i, p)
        fields += [(f"ema{p}_s", _d(0), s_upd), (f"ema{p}_e", NAN_SQL, e_upd)]
        new_e[p] = e_upd
    if spec.macd:
        fast, slow, sig = spec.macd
        macd = f"(({new_e[fast]}) - ({new_e[slow]}))"
        k = f"({i} - {slow - 1})"
        s_upd, e_upd = _seeded_ema("acc.sig_s", "acc.sig_e", macd, k, sig)
        s_upd = f"CASE WHEN {k} >= 0 THEN {s_upd} ELSE acc.sig_s END"
        fields += [("sig_s", _d(0), s_upd), ("sig_e", NAN_SQL, e_upd)]
    if spec.rsi:
        gain = f"greatest({c} - {prev}, {_d(0)})"
        loss = f"greatest({prev} - {c}, {_d(0)})"
        j = f"({i} - 1)"
        for p in spec.rsi:
            gs, g = _seeded_wilder(f"acc.rsi{p}_gs", f"acc.rsi{p}_g", gain, j, p)
            ls, lv = _seeded_wilder(f"acc.rsi{p}_ls", f"acc.rsi{p}_l", loss, j, p)
            fields += [(f"rsi{p}_gs", _d(0), gs), (f"rsi{p}_ls", _d(0), ls),
                       (f"rsi{p}_g", NAN_SQL, g), (f"rsi{p}_l", NAN_SQL, lv)]
    if spec.atr:
        tr = (f"CASE WHEN {i} = 0 THEN {h} - {lo} ELSE "
              f"greatest({h} - {lo}, abs({h} - {prev}), abs({lo} - {prev})) END")
        s_upd, m_upd = _seeded_wilder("acc.atr_s", "acc.atr_m", f"({tr})", i, spec.atr)
        fields += [("atr_s", _d(0), s_upd), ("atr_m", NAN_SQL, m_upd)]
    if spec.obv:
        fields += [("obv", _d(0), f"CASE WHEN {i} = 0 THEN {v} ELSE acc.obv + signum({c} - {prev}) * {v} END")]
    fields += [("i", "0", f"{i} + 1"), ("prev", NAN_SQL, c)]
    return fields


def fold_sql(array_sql: str, spec: FoldSpec) -> str:
    """SQL text of the fold over the array expression ``array_sql``."""
    fields = fold_fields(spec)
    zero = ", ".join(f"'{n}', {init}" for n, init, _ in fields)
    step = ", ".join(f"'{n}', {upd}" for n, _, upd in fields)
    return f"aggregate({array_sql}, named_struct({zero}), (acc, x) -> named_struct({step}))"


def fold(array_column: str, spec: FoldSpec) -> Column:
    """The fold over the array column named ``array_column``; returns the final state."""
    return F.expr(fold_sql(f"`{array_column}`", spec))
