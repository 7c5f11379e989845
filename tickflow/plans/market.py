"""Trade, candle, indicator and signal jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import anomalies as A
from tickflow.operators import candles as C
from tickflow.operators import indicators as I
from tickflow.operators import predictions as P
from tickflow.operators import signals as S
from tickflow.operators.refresh import rows_in_reach
from tickflow.operators import strategy as Y
from tickflow.operators import trades as T
from tickflow.session import materialize, run_folder, use_utc
from tickflow.sources.sinks import write_messages
from tickflow.sources.stored import day_of, keep
from tickflow.sources.tables import read_table

DEFAULT_PAIR = "ORBXUSDT"


# --- shared inputs -----------------------------------------------------------

def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, de-duplicated trades of the trade feed."""
    use_utc(spark)
    return T.clean_trades(read_table(spark, data_dir, "trade_feed"))


def minute_candles(spark: SparkSession, data_dir: str, pair: str | None = None) -> DataFrame:
    """Final one-minute candles of the candle message stream, of all pairs or one."""
    use_utc(spark)
    updates = read_table(spark, data_dir, "candle_updates")
    if pair is not None:
        updates = updates.filter(F.col("pair") == pair)
    return C.final_candles(updates, 60)


def all_candles(spark: SparkSession, data_dir: str, candle_seconds: int = 60) -> DataFrame:
    """Final candles of one timeframe from both feeds, one-minute candles built from trades winning."""
    use_utc(spark)
    messages = C.final_candles(read_table(spark, data_dir, "candle_updates"), candle_seconds)
    if candle_seconds != 60:
        return messages
    return C.union_live_backfill(messages, C.ohlcv(clean_trades(spark, data_dir), 60)).drop("origin")


def indicators(spark: SparkSession, data_dir: str, pair: str | None = None, **only) -> DataFrame:
    """Indicator rows for a job that reads them once, of all pairs or one.

    ``only`` names the indicators to compute, with their settings; all if empty.
    """
    none = {"sma": (), "ema": (), "rsi": (), "macd": None, "bbands": None, "stochastic": None, "atr": None, "obv": False}
    config = I.IndicatorConfig(**(none | only)) if only else I.DEFAULT_CONFIG
    return I.technical_indicators(minute_candles(spark, data_dir, pair), config)


def indicator_table(spark: SparkSession, data_dir: str,
                    config: I.IndicatorConfig = I.DEFAULT_CONFIG) -> DataFrame:
    """The indicator table over the final one-minute candles, written once to
    the checkpoint folder for jobs that read it several times."""
    return materialize(I.technical_indicators(minute_candles(spark, data_dir), config))


# --- trades ------------------------------------------------------------------

def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return T.normalize_trades(read_table(spark, data_dir, "trade_feed"))


def ingest_trades(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean trades, published in ``out``/messages, with invalid messages in ``out``/quarantine.

    Without ``out``, a new folder under the checkpoint folder is taken.
    """
    out = out or run_folder(spark, "ingest_trades")
    trades = clean_trades(spark, data_dir)
    trades.write.mode("overwrite").parquet(f"{out}/trades")
    trades = spark.read.schema(trades.schema).parquet(f"{out}/trades")
    write_messages(T.trade_messages(trades), f"{out}/messages", "overwrite")
    quarantine_trades(spark, data_dir).write.mode("overwrite").parquet(f"{out}/quarantine")
    return trades


def trades_table(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return keep(T.trades_table(clean_trades(spark, data_dir)), "trades", store)


def trade_messages_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.trade_messages(clean_trades(spark, data_dir))


# --- candles -----------------------------------------------------------------

def ohlcv(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return keep(C.ohlcv(clean_trades(spark, data_dir), 60), "candles", store)


def ohlcv_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.ohlcv_multi(clean_trades(spark, data_dir))


def ohlcv_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.ohlcv_rollup(minute_candles(spark, data_dir))


def vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.vwap(clean_trades(spark, data_dir), 60)


def order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.order_flow(clean_trades(spark, data_dir), 60)


def market_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes, jumps and unusual volume in the candles built from trades."""
    return A.market_anomalies(C.ohlcv(clean_trades(spark, data_dir), 60))


def candle_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    use_utc(spark)
    return keep(C.candle_upsert(read_table(spark, data_dir, "candle_updates")), "message_candles", store)


def union_live_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    messages = C.final_candles(read_table(spark, data_dir, "candle_updates"), None)
    return C.union_live_backfill(messages, C.ohlcv(clean_trades(spark, data_dir), 60))


# --- indicators and views ----------------------------------------------------

def technical_indicators(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return keep(indicators(spark, data_dir), "indicators", store)


def scan_horizon(spark: SparkSession, data_dir: str, pair: str = DEFAULT_PAIR, candle_seconds: int = 60,
                 days: int = 30, now_ms: int | None = None) -> DataFrame:
    """One pair's indicator rows of the last ``days`` in time order, over the candles of both feeds.

    ``now_ms`` defaults to the newest window of all pairs.
    """
    candles = all_candles(spark, data_dir, candle_seconds)
    if now_ms is None:
        now_ms = candles.agg(F.max("window_start_ms")).first()[0] or 0
    rows = I.technical_indicators(candles.filter(F.col("pair") == pair))
    return rows.filter(F.col("window_start_ms") > now_ms - days * 86_400_000).orderBy("window_start_ms")


def obv_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.obv_all_time(minute_candles(spark, data_dir))


def bb_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.bb_width(indicators(spark, data_dir, bbands=I.DEFAULT_CONFIG.bbands))


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest row of every pair, computed from the days that hold its last candles."""
    candles = materialize(minute_candles(spark, data_dir).withColumn("day", day_of(F.col("window_start_ms"))))
    newest = candles.groupBy("pair", "candle_seconds").agg(F.max("day").alias("day"))
    days = rows_in_reach(candles, newest, I.DEFAULT_CONFIG.max_candles - 1)
    near = candles.join(days, ["pair", "candle_seconds", "day"], "left_semi")
    return S.latest_indicators(I.technical_indicators(near))


def rsi_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rsi_signals(indicators(spark, data_dir))


def macd_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.macd_signals(indicators(spark, data_dir))


def strategy_backtest(spark: SparkSession, data_dir: str, trades_path: str | None = None) -> DataFrame:
    """Results of trading each pair by its MACD trend.

    The list of trades is written to ``trades_path``, or to a new folder under the checkpoint folder.
    """
    signals = materialize(S.macd_signals(indicators(spark, data_dir, macd=I.DEFAULT_CONFIG.macd)))
    trades = Y.trend_trades(signals)
    path = trades_path or run_folder(spark, "strategy_trades")
    trades.write.parquet(path)
    return Y.strategy_results(signals, spark.read.schema(trades.schema).parquet(path))


def bbands_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.bbands_position(indicators(spark, data_dir, bbands=I.DEFAULT_CONFIG.bbands))


def trend_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.trend_analysis(indicators(spark, data_dir))


def market_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.market_signals(indicators(spark, data_dir, sma=(7, 21), rsi=(14,), macd=I.DEFAULT_CONFIG.macd))


def latest_rsi(spark: SparkSession, data_dir: str, pair: str = DEFAULT_PAIR) -> DataFrame:
    return S.latest_rsi(indicators(spark, data_dir, pair, rsi=(14,)), pair)


def latest_macd_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.latest_macd_hist(indicators(spark, data_dir, macd=I.DEFAULT_CONFIG.macd))


def series_candlestick(spark: SparkSession, data_dir: str, pair: str = DEFAULT_PAIR,
                       from_ms: int | None = None, to_ms: int | None = None) -> DataFrame:
    return S.series_candlestick(minute_candles(spark, data_dir, pair), pair, 60, from_ms, to_ms)


def series_price_sma(spark: SparkSession, data_dir: str, pair: str = DEFAULT_PAIR,
                     from_ms: int | None = None, to_ms: int | None = None) -> DataFrame:
    return S.series_price_sma(indicators(spark, data_dir, pair, sma=(7, 21), ema=(7,)), pair, 60, from_ms, to_ms)


def rsi_histogram(spark: SparkSession, data_dir: str, pair: str = DEFAULT_PAIR) -> DataFrame:
    return S.rsi_histogram(indicators(spark, data_dir, pair, rsi=(14,)), pair)


def validate_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct pair argument seen in trades and predictions, checked as
    the prediction API checks it."""
    use_utc(spark)
    symbols = read_table(spark, data_dir, "trade_feed").select(F.col("symbol").alias("pair"))
    pairs = read_table(spark, data_dir, "prediction_log").select("pair")
    candidates = symbols.unionByName(pairs).filter(F.col("pair").isNotNull()).distinct()
    return candidates.select("pair", *P.pair_check(F.col("pair")))


def quarantine_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid trade messages, as landed, with the first rule each breaks."""
    use_utc(spark)
    return T.quarantine(read_table(spark, data_dir, "trade_feed"))
