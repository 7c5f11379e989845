"""OHLCV candles: from trades, from candle messages, and rolled up.

Candles are grouped by (pair, epoch-aligned window start). Open and close are
``min_by``/``max_by`` of price over the trade order (timestamp_ms, agg_id with
null first, received_ms), so each candle is one partial + final aggregation:
one shuffle, map-side combine, no per-window sort, and a hot pair still splits
over its many windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.scalars import window_start
from tickflow.operators.keys import latest_by_key
from tickflow.schemas import CANDLE_COLUMNS, CANDLE_KEY

LONG_MIN = -(2**63)

# Timeframes of the candle service, in seconds.
TIMEFRAMES = (60, 300, 900, 3600)


def _trade_order():
    return F.struct(
        F.col("timestamp_ms"),
        F.coalesce(F.col("agg_id"), F.lit(LONG_MIN)).alias("agg"),
        F.col("received_ms"),
        F.col("price"),
    )


def ohlcv(trades: DataFrame, candle_seconds: int = 60) -> DataFrame:
    """Candles of one timeframe from clean trades; empty windows give no row."""
    size = candle_seconds * 1000
    order = _trade_order()
    return (
        trades.withColumn("window_start_ms", window_start(F.col("timestamp_ms"), size))
        .groupBy("pair", "window_start_ms")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("quantity").alias("volume"),
        )
        .select(
            "pair", "open", "high", "low", "close", "volume", "window_start_ms",
            (F.col("window_start_ms") + F.lit(size)).alias("window_end_ms"),
            F.lit(candle_seconds).cast("int").alias("candle_seconds"),
        )
    )


def ohlcv_multi(trades: DataFrame, timeframes: Iterable[int] = TIMEFRAMES) -> DataFrame:
    """Candles at several timeframes in one grouped pass.

    Each trade is tagged with its window in every timeframe (a generate, no
    extra scan), then one aggregation groups by (pair, size, window).
    """
    sizes = F.array(*[F.lit(int(s)) for s in timeframes])
    order = _trade_order()
    tagged = trades.withColumn("candle_seconds", F.explode(sizes)).withColumn(
        "window_start_ms",
        window_start(F.col("timestamp_ms"), F.col("candle_seconds").cast("bigint") * 1000),
    )
    return (
        tagged.groupBy("pair", "candle_seconds", "window_start_ms")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("quantity").alias("volume"),
        )
        .select(
            "pair", "open", "high", "low", "close", "volume", "window_start_ms",
            (F.col("window_start_ms") + F.col("candle_seconds").cast("bigint") * 1000).alias(
                "window_end_ms"
            ),
            F.col("candle_seconds").cast("int").alias("candle_seconds"),
        )
    )


def vwap(trades: DataFrame, candle_seconds: int = 60) -> DataFrame:
    """Volume-weighted average price, volume and trade count per candle."""
    size = candle_seconds * 1000
    return (
        trades.withColumn("window_start_ms", window_start(F.col("timestamp_ms"), size))
        .groupBy("pair", "window_start_ms")
        .agg(
            F.sum(F.col("price") * F.col("quantity")).alias("_pv"),
            F.sum("quantity").alias("volume"),
            F.count(F.lit(1)).alias("n_trades"),
        )
        .select(
            "pair", "window_start_ms", F.lit(candle_seconds).cast("int").alias("candle_seconds"),
            F.try_divide(F.col("_pv"), F.col("volume")).alias("vwap"),
            "volume", "n_trades",
        )
    )


def order_flow(trades: DataFrame, candle_seconds: int = 60) -> DataFrame:
    """Volume by the side that took the offer, and price moves, per pair and window.

    Trades without a side count in neither volume. A window's trades are sorted
    together, so no task holds more of a pair than one window.
    """
    keys = ["pair", "window_start_ms"]
    windowed = trades.withColumn("window_start_ms", window_start(F.col("timestamp_ms"), candle_seconds * 1000))
    before = F.lag("price").over(Window.partitionBy(*keys).orderBy(_trade_order()))
    side = lambda sells: F.coalesce(F.sum(F.when(F.col("is_buyer_maker") == sells, F.col("quantity"))), F.lit(0.0))
    flow = windowed.withColumn("_before", before).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_trades"),
        side(False).alias("buy_volume"),
        side(True).alias("sell_volume"),
        F.count(F.when(F.col("price") > F.col("_before"), 1)).alias("upticks"),
        F.count(F.when(F.col("price") < F.col("_before"), 1)).alias("downticks"),
    )
    share = F.try_divide(F.col("buy_volume"), F.col("buy_volume") + F.col("sell_volume"))
    return flow.select(*keys, "n_trades", "buy_volume", "sell_volume", share.alias("buy_share"), "upticks", "downticks")


def fold_trades(trades: DataFrame, start: Column, update: Callable[[Column, Column], Column],
                candle_seconds: int = 60) -> DataFrame:
    """A caller's own figure per pair and window: ``update(value, trade)`` applied
    trade by trade in trade order, from ``start``; column ``value``."""
    windowed = trades.withColumn("window_start_ms", window_start(F.col("timestamp_ms"), candle_seconds * 1000))
    trade = F.struct(_trade_order().alias("order"), "price", "quantity", "is_buyer_maker", "timestamp_ms")
    gathered = windowed.groupBy("pair", "window_start_ms").agg(F.array_sort(F.collect_list(trade)).alias("_trades"))
    return gathered.select("pair", "window_start_ms", F.aggregate("_trades", start, update).alias("value"))


def candle_upsert(updates: DataFrame) -> DataFrame:
    """Converge candle messages into the candle table: last emitted message wins.

    Among equal emitted_ms the live topic 'candles' wins; ``n_messages`` counts
    every message of the key, replays included.
    """
    slim = updates.select(
        *CANDLE_COLUMNS, "emitted_ms", (F.col("topic") == "candles").alias("_live")
    )
    out = latest_by_key(slim, CANDLE_KEY, ["emitted_ms", "_live"], count_as="n_messages")
    return out.select(*CANDLE_COLUMNS, "n_messages")


def final_candles(updates: DataFrame, candle_seconds: int | None = 60) -> DataFrame:
    """Final candles (no message count), optionally of one timeframe.

    The timeframe filter is applied to the messages, so it reaches the scan.
    """
    if candle_seconds is not None:
        updates = updates.filter(F.col("candle_seconds") == candle_seconds)
    return candle_upsert(updates).drop("n_messages")


def ohlcv_rollup(minutes: DataFrame, targets: Iterable[int] = (300, 900, 3600)) -> DataFrame:
    """Roll one-minute candles up to larger timeframes.

    open/close come from the earliest/latest minute, high/low are max/min (NaN
    ordered above every number, as in SQL), volume sums non-null volumes.
    """
    sizes = F.array(*[F.lit(int(s)) for s in targets])
    tagged = minutes.withColumn("candle_seconds", F.explode(sizes)).withColumn(
        "_start", window_start(F.col("window_start_ms"), F.col("candle_seconds").cast("bigint") * 1000)
    )
    return (
        tagged.groupBy("pair", "candle_seconds", "_start")
        .agg(
            F.min_by("open", "window_start_ms").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "window_start_ms").alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("n_minutes"),
        )
        .select(
            "pair", "open", "high", "low", "close", "volume",
            F.col("_start").alias("window_start_ms"),
            (F.col("_start") + F.col("candle_seconds").cast("bigint") * 1000).alias("window_end_ms"),
            F.col("candle_seconds").cast("int").alias("candle_seconds"),
            "n_minutes",
        )
    )


def union_live_backfill(message_candles: DataFrame, trade_candles: DataFrame) -> DataFrame:
    """One candle table from both feeds; a candle built from trades replaces a
    message candle of the same key. ``origin`` tells which was kept."""
    both = message_candles.select(*CANDLE_COLUMNS, F.lit("messages").alias("origin")).unionByName(
        trade_candles.select(*CANDLE_COLUMNS, F.lit("trades").alias("origin"))
    )
    out = latest_by_key(both, CANDLE_KEY, [(F.col("origin") == "trades")])
    return out.select(*CANDLE_COLUMNS, "origin")
