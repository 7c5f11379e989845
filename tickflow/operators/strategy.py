"""Backtest of the MACD trend as a strategy: hold the coin while the trend is up, else nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.scalars import positive_finite
from tickflow.operators.keys import previous_value, running_max, running_sum

DAY_MS = 86_400_000
# Share of the price that each purchase and each sale costs.
COST = 0.001


def gain(bought, sold, cost: float = COST):
    """Return of buying at one price and selling at another, after costs."""
    return sold * (1 - cost) / (bought * (1 + cost)) - 1


def trend_trades(signals: DataFrame, cost: float = COST) -> DataFrame:
    """Trades of the strategy: (pair, entry_ms, exit_ms, entry_price, exit_price, return).

    Bought at the first row of an upward trend and sold at the next row without
    one, at the latest on the pair's last row, which never buys. Rows without a
    positive price are passed over.
    """
    rows = signals.where(positive_finite(F.col("close"))).select(
        "pair", "window_start_ms", "close", (F.col("macd_trend") == "BULLISH").alias("up"))
    last = rows.groupBy("pair").agg(F.max("window_start_ms").alias("_last"))
    seen = previous_value(rows, "pair", "window_start_ms", "up", DAY_MS, "_held").join(last, "pair")
    held, at_end = F.coalesce("_held", F.lit(False)), F.col("window_start_ms") == F.col("_last")
    buys, sells = F.col("up") & ~held & ~at_end, held & (~F.col("up") | at_end)
    orders = seen.where(buys | sells).select(
        "pair", "window_start_ms", sells.alias("sells"), F.struct("window_start_ms", "close").alias("order"))
    # Purchases and sales alternate, so each sale's purchase is the order before it.
    closed = previous_value(orders, "pair", "window_start_ms", "order", DAY_MS, "bought").where("sells")
    return closed.select(
        "pair", F.col("bought.window_start_ms").alias("entry_ms"), F.col("order.window_start_ms").alias("exit_ms"),
        F.col("bought.close").alias("entry_price"), F.col("order.close").alias("exit_price"),
        gain(F.col("bought.close"), F.col("order.close"), cost).alias("return"))


def strategy_results(signals: DataFrame, trades: DataFrame, cost: float = COST) -> DataFrame:
    """Per pair: number of trades, their total return, share of gains, Sharpe ratio and
    largest fall in value, beside the return of buying once and holding."""
    grown = running_sum(trades.withColumn("_log", F.log1p("return")), "pair", "exit_ms", "_log", DAY_MS, "_sum")
    peaks = running_max(grown, "pair", "exit_ms", "_sum", DAY_MS, "_peak")
    fall = 1 - F.exp(F.col("_sum") - F.greatest("_peak", F.lit(0.0)))
    traded = peaks.groupBy("pair").agg(
        F.count("*").alias("n"), F.sum("_log").alias("log"), F.avg((F.col("return") > 0).cast("double")).alias("win_rate"),
        F.try_divide(F.avg("return"), F.stddev_samp("return")).alias("sharpe"), F.max(fall).alias("fall"))
    priced = signals.where(positive_finite(F.col("close"))).groupBy("pair").agg(
        F.min_by("close", "window_start_ms").alias("first"), F.max_by("close", "window_start_ms").alias("last"))
    known = lambda name: F.coalesce(F.col(name), F.lit(0))
    return priced.join(traded, "pair", "left").select(
        "pair", known("n").alias("n_trades"), F.expm1(known("log")).alias("total_return"),
        gain(F.col("first"), F.col("last"), cost).alias("hold_return"), "win_rate", "sharpe",
        known("fall").cast("double").alias("max_drawdown"))
