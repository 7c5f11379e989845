"""Monitoring jobs: health numbers, per-pair volume, stage checks, statuses.

The indicator table has a row for each final candle, so its rows are counted on the
candles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import candles as C
from tickflow.operators import health as H
from tickflow.plans.market import clean_trades, indicator_table, minute_candles
from tickflow.plans.news import news_table
from tickflow.plans.predictions import prediction_table
from tickflow.plans.social import social_table


def stage_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.stage_health(minute_candles(spark, data_dir))


def volume_per_pair(spark: SparkSession, data_dir: str, now_ms: int | None = None) -> DataFrame:
    return H.volume_per_pair(minute_candles(spark, data_dir), now_ms)


def stage_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = clean_trades(spark, data_dir)
    return H.stage_checks([
        ("trades", trades, "pair", "timestamp_ms"),
        ("candles", C.ohlcv(trades, 60), "pair", "window_start_ms"),
        ("indicators", minute_candles(spark, data_dir), "pair", "window_start_ms"),
        ("social", social_table(spark, data_dir), "coin", "time_ms"),
        ("news", news_table(spark, data_dir), None, "timestamp_ms"),
        ("predictions", prediction_table(spark, data_dir), "pair", "ts_ms"),
    ])


def health_status(spark: SparkSession, data_dir: str, now_ms: int | None = None) -> DataFrame:
    return H.health_status(indicator_table(spark, data_dir), now_ms)
