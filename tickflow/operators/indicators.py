"""Technical indicators over each pair's last ``max_candles`` candles.

For every candle the indicators see only the last n = min(max_candles, rows so
far) candles of its pair; fewer than two rows give all nulls and each indicator
stays null until its minimum n. Missing or NaN inputs propagate; NaN and
infinite results become null.

Plan: a per-pair row index (``row_index``), then ``halo_chunks`` so the
look-back work is grouped by (pair, chunk) rather than by pair, which keeps a
hot pair from landing in one task and bounds every group. Each group runs the
vectorised indicator kernel (the same code the streaming job uses on its
keyed state).
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import indicator_kernel as kernel
from tickflow.functions.folds import FoldSpec, fold
from tickflow.functions.scalars import finite_or_null, nan_if_null
from tickflow.operators.keys import halo_chunks, row_index, running_sum, previous_value
from tickflow.schemas import CANDLE_COLUMNS
from tickflow.session import ship_package

# Rows per day of one-minute candles: the span of the time chunks used for the
# per-pair row index is this many windows.
WINDOWS_PER_CHUNK = 1440


@dataclass(frozen=True)
class IndicatorConfig:
    """Indicator set and parameters; an empty tuple or None disables one."""

    max_candles: int = 100
    sma: tuple[int, ...] = (7, 14, 21, 50)
    ema: tuple[int, ...] = (7, 14, 21, 50)
    rsi: tuple[int, ...] = (7, 14, 21)
    macd: tuple[int, int, int] | None = (12, 26, 9)
    bbands: tuple[int, float] | None = (20, 2.0)
    bbands_ddof: int = 0
    stochastic: tuple[int, int] | None = (14, 3)
    atr: int | None = 14
    obv: bool = True

    @classmethod
    def from_dict(cls, conf: dict) -> "IndicatorConfig":
        """Build from a mapping name -> {enabled, parameters...}.

        The mapping may stand under the key ``indicators``, and ``stoch`` is short
        for ``stochastic``. Any other unknown name is an error.
        """
        conf = {**{k: v for k, v in conf.items() if k != "indicators"}, **(conf.get("indicators") or {})}
        if "stoch" in conf:
            conf["stochastic"] = conf.pop("stoch")
        unknown = conf.keys() - {"max_candles", "sma", "ema", "rsi", "macd", "bbands", "stochastic", "atr", "obv"}
        if unknown:
            raise ValueError(f"unknown indicators: {', '.join(sorted(unknown))}")

        def on(name):
            item = conf.get(name, {})
            return item.get("enabled", True)

        kw = {}
        if "max_candles" in conf:
            kw["max_candles"] = int(conf["max_candles"])
        for name in ("sma", "ema"):
            if name in conf:
                kw[name] = tuple(conf[name].get("periods", ())) if on(name) else ()
        if "rsi" in conf:
            kw["rsi"] = tuple(conf["rsi"].get("periods", (14,))) if on("rsi") else ()
        if "macd" in conf:
            m = conf["macd"]
            kw["macd"] = (m.get("fast", 12), m.get("slow", 26), m.get("signal", 9)) if on("macd") else None
        if "bbands" in conf:
            b = conf["bbands"]
            kw["bbands"] = (b.get("period", 20), float(b.get("std", 2.0))) if on("bbands") else None
            kw["bbands_ddof"] = int(b.get("ddof", 0))
        if "stochastic" in conf:
            s = conf["stochastic"]
            kw["stochastic"] = (s.get("k", 14), s.get("d", 3)) if on("stochastic") else None
        if "atr" in conf:
            kw["atr"] = conf["atr"].get("period", 14) if on("atr") else None
        if "obv" in conf:
            kw["obv"] = on("obv")
        return cls(**kw)

    def columns(self) -> list[str]:
        """Indicator column names, in table order."""
        cols = [f"sma_{p}" for p in self.sma] + [f"ema_{p}" for p in self.ema]
        cols += [f"rsi_{p}" for p in self.rsi]
        if self.macd:
            cols += ["macd", "macd_signal", "macd_hist"]
        if self.bbands:
            cols += ["bb_upper", "bb_middle", "bb_lower"]
        if self.stochastic:
            cols += ["stoch_k", "stoch_d"]
        if self.atr:
            cols += [f"atr_{self.atr}"]
        if self.obv:
            cols += ["obv"]
        return cols


DEFAULT_CONFIG = IndicatorConfig()


def config_for(columns: Iterable[str]) -> IndicatorConfig:
    """The settings that compute those of ``columns`` that are indicators, and no others."""
    columns = list(columns)
    periods = lambda name: tuple(sorted({int(c[len(name) + 1 :]) for c in columns if re.fullmatch(rf"{name}_\d+", c)}))
    has = lambda start: any(c.startswith(start) for c in columns)
    default = IndicatorConfig()
    return IndicatorConfig(
        sma=periods("sma"), ema=periods("ema"), rsi=periods("rsi"), macd=default.macd if has("macd") else None,
        bbands=default.bbands if has("bb_") else None, stochastic=default.stochastic if has("stoch_") else None,
        atr=next(iter(periods("atr")), None), obv="obv" in columns,
    )
INDICATOR_COLUMNS = DEFAULT_CONFIG.columns()


def _finite(sql: str) -> str:
    return f"CASE WHEN isnan({sql}) OR abs({sql}) = double('infinity') THEN NULL ELSE {sql} END"


def technical_indicators(
    candles: DataFrame,
    config: IndicatorConfig = DEFAULT_CONFIG,
    chunk_rows: int = 5_000,
    engine: str = "kernel",
) -> DataFrame:
    """Each candle plus its indicators (one row per input candle).

    ``candles`` must be unique on (pair, candle_seconds, window_start_ms).
    ``chunk_rows`` is the number of a pair's rows one task handles.

    ``engine="kernel"`` (default) runs the vectorised numpy kernel in
    ``applyInArrow`` over (pair, chunk) groups. ``engine="sql"`` computes the
    same values with window frames and an ``aggregate`` fold, all on the JVM;
    it needs no Python workers but evaluates the fold interpretively, so it is
    much slower.
    """
    if engine == "kernel":
        return _with_kernel(candles, config, chunk_rows)
    if engine != "sql":
        raise ValueError(f"unknown engine {engine!r}")
    lookback = config.max_candles - 1
    keys = ["pair", "candle_seconds"]
    base = candles.select(*CANDLE_COLUMNS).withColumns(
        {f"_{c}": nan_if_null(F.col(c)) for c in ("high", "low", "close", "volume")}
    )
    span = 60_000 * WINDOWS_PER_CHUNK
    indexed = row_index(base, keys, "window_start_ms", span, index_as="_idx")
    chunked = halo_chunks(indexed, "_idx", chunk_rows, lookback)
    spec_sql = "PARTITION BY pair, candle_seconds, _chunk ORDER BY _idx"

    def over(agg: str, p: int) -> str:
        return f"{agg} OVER ({spec_sql} ROWS BETWEEN {p - 1} PRECEDING AND CURRENT ROW)"

    cols: dict[str, str] = {}
    for p in config.sma:
        cols[f"sma_{p}"] = f"CASE WHEN _idx >= {p - 1} THEN {over('avg(_close)', p)} END"
    if config.bbands:
        p, k = config.bbands
        sd_fn = "stddev_samp" if config.bbands_ddof == 1 else "stddev_pop"
        mid, sd = over("avg(_close)", p), over(f"{sd_fn}(_close)", p)
        ok = f"_idx >= {p - 1}"
        cols["bb_upper"] = f"CASE WHEN {ok} THEN {mid} + {float(k)!r}D * {sd} END"
        cols["bb_middle"] = f"CASE WHEN {ok} THEN {mid} END"
        cols["bb_lower"] = f"CASE WHEN {ok} THEN {mid} - {float(k)!r}D * {sd} END"

    spec = FoldSpec(
        ema=tuple(config.ema), rsi=tuple(config.rsi), macd=config.macd,
        atr=config.atr, obv=config.obv,
    )
    recurrent = bool(config.ema or config.rsi or config.macd or config.atr or config.obv)
    step = chunked
    if config.stochastic:
        kp, sp = config.stochastic
        hh, ll = over("max(_high)", kp), over("min(_low)", kp)
        gaps = over("max(CAST(isnan(_high) OR isnan(_low) AS INT))", kp)
        raw = (f"CASE WHEN {gaps} > 0 OR isnan(_close) THEN double('NaN') "
               f"WHEN {hh} = {ll} THEN 0D ELSE 100D * (_close - {ll}) / ({hh} - {ll}) END")
        step = step.withColumn("_stoch_raw", F.expr(raw))
        step = step.withColumn("_stoch_k", F.expr(over("avg(_stoch_raw)", sp)))
        k_min = kp + sp - 1
        cols["stoch_k"] = f"CASE WHEN _idx >= {k_min - 1} THEN _stoch_k END"
        cols["stoch_d"] = f"CASE WHEN _idx >= {k_min + sp - 2} THEN {over('avg(_stoch_k)', sp)} END"
    if recurrent:
        last_n = over("collect_list(named_struct('h', _high, 'l', _low, 'c', _close, 'v', _volume))",
                      config.max_candles)
        step = step.withColumn("_last_n", F.expr(last_n)).withColumn("_state", fold("_last_n", spec))
        n = f"least(_idx + 1, {config.max_candles})"
        for p in config.ema:
            cols[f"ema_{p}"] = f"CASE WHEN {n} >= {p} THEN _state.ema{p}_e END"
        for p in config.rsi:
            g, lo = f"_state.rsi{p}_g", f"_state.rsi{p}_l"
            cols[f"rsi_{p}"] = f"CASE WHEN {n} >= {p + 1} THEN try_divide(100D * {g}, {g} + {lo}) END"
        if config.macd:
            fast, slow, sig = config.macd
            macd = f"(_state.ema{fast}_e - _state.ema{slow}_e)"
            cols["macd"] = f"CASE WHEN {n} >= {slow} THEN {macd} END"
            cols["macd_signal"] = f"CASE WHEN {n} >= {slow + sig - 1} THEN _state.sig_e END"
            cols["macd_hist"] = f"CASE WHEN {n} >= {slow + sig - 1} THEN {macd} - _state.sig_e END"
        if config.atr:
            cols[f"atr_{config.atr}"] = f"CASE WHEN {n} >= {config.atr} THEN _state.atr_m END"
        if config.obv:
            cols["obv"] = "_state.obv"

    exprs = list(CANDLE_COLUMNS) + ["_halo"]
    for name in config.columns():
        exprs.append(f"CASE WHEN _idx >= 1 THEN {_finite('(' + cols[name] + ')')} END AS {name}")
    # Windows are evaluated before the halo copies are dropped.
    return step.selectExpr(*exprs).filter(~F.col("_halo")).drop("_halo")


def _kernel_udf(config: IndicatorConfig, names: list[str]):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_idx")
        # Missing values become NaN here; the candles themselves are passed on as they are.
        values = [rows[c].to_numpy().astype("float64", copy=False) for c in ("high", "low", "close", "volume")]
        found = kernel.compute(*values, rows["_idx"].to_numpy(), config)
        out = rows.select(CANDLE_COLUMNS)
        for name in names:
            out = out.append_column(name, pa.array(found[name], pa.float64()))
        return out.filter(pc.invert(rows["_halo"]))

    return run


def _with_kernel(candles: DataFrame, config: IndicatorConfig, chunk_rows: int) -> DataFrame:
    ship_package(candles.sparkSession)
    base = candles.select(*CANDLE_COLUMNS)
    indexed = row_index(base, ["pair", "candle_seconds"], "window_start_ms", 60_000 * WINDOWS_PER_CHUNK, index_as="_idx")
    chunked = halo_chunks(indexed, "_idx", chunk_rows, config.max_candles - 1)
    names = config.columns()
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in base.schema.fields] + [f"{n} double" for n in names])
    out = chunked.select(*CANDLE_COLUMNS, "_idx", "_halo", "_chunk").groupBy("pair", "candle_seconds", "_chunk").applyInArrow(
        _kernel_udf(config, names), schema
    )
    return out.select(*CANDLE_COLUMNS, *[finite_or_null(F.col(n)).alias(n) for n in names])


def obv_all_time(candles: DataFrame) -> DataFrame:
    """On-balance volume over each pair's whole history.

    The first candle counts +volume, then sign(close change) * volume; a missing
    close or volume makes that row and all later rows of the pair null. Built
    from per-day-chunk tables (previous close, running sums), so no window ever
    spans a whole pair.
    """
    keys = ["pair", "candle_seconds"]
    span = 60_000 * WINDOWS_PER_CHUNK
    base = candles.select(
        "pair", "candle_seconds", "window_start_ms",
        nan_if_null(F.col("close")).alias("_c"), nan_if_null(F.col("volume")).alias("_v"),
    )
    with_prev = previous_value(base, keys, "window_start_ms", "_c", span, "_pc")
    opening = F.when(F.isnan("_c"), F.col("_c")).otherwise(F.col("_v"))
    step = F.when(~F.col("_has_prev"), opening).otherwise(
        F.signum(F.col("_c") - F.col("_pc")) * F.col("_v")
    )
    summed = running_sum(with_prev.withColumn("_s", step), keys, "window_start_ms", "_s", span, "_obv")
    return summed.select(
        "pair", "window_start_ms", "candle_seconds", finite_or_null(F.col("_obv")).alias("obv")
    )


def bb_width(indicators: DataFrame) -> DataFrame:
    """Bollinger band width (upper - lower) / middle; null when middle is 0."""
    width = F.try_divide(F.col("bb_upper") - F.col("bb_lower"), F.col("bb_middle"))
    return indicators.select(
        "pair", "window_start_ms", "candle_seconds", finite_or_null(width).alias("bb_width")
    )
