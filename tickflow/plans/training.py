"""Feature, training-frame, drift and model-evaluation jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import drift as D
from tickflow.operators import features as X
from tickflow.operators import candles as C
from tickflow.operators import indicators as I
from tickflow.operators import predictions as P
from tickflow.operators import signals as S
from tickflow.plans.market import all_candles, clean_trades, indicator_table, minute_candles
from tickflow.plans.predictions import matched_predictions
from tickflow.plans.social import social_table
from tickflow.session import materialize

HORIZON_SECONDS = 300


def feature_frame(spark: SparkSession, data_dir: str, features: Sequence[str] = X.TRAINING_FEATURES) -> DataFrame:
    """Indicator rows over the candles of both feeds with time and social features
    and the target, uncleaned; only indicators among ``features`` are computed."""
    candles = materialize(all_candles(spark, data_dir))
    rows = materialize(I.technical_indicators(candles, I.config_for(features)))
    return X.feature_frame(rows, social_table(spark, data_dir), HORIZON_SECONDS)


def training_rows(spark: SparkSession, data_dir: str, features: Sequence[str] = X.TRAINING_FEATURES,
                  required: Sequence[str] = ()) -> DataFrame:
    """Cleaned, split training rows with their per-pair index and counts."""
    return X.training_frame(feature_frame(spark, data_dir, features), features, required)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.time_features(minute_candles(spark, data_dir))


def social_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.social_features(minute_candles(spark, data_dir), social_table(spark, data_dir))


def target_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.target_lead(minute_candles(spark, data_dir), HORIZON_SECONDS)


def training_frame(spark: SparkSession, data_dir: str, features: Sequence[str] = X.TRAINING_FEATURES,
                   required: Sequence[str] = ()) -> DataFrame:
    """The rows models learn from and are tested on; an error if there are none."""
    rows = materialize(training_rows(spark, data_dir, features, required).drop("row_idx", "n_rows"))
    if rows.isEmpty():
        raise ValueError("no row has all features and a target")
    return rows


def missing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.missing_ratio(feature_frame(spark, data_dir))


def time_series_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.time_series_split(training_rows(spark, data_dir))


def baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.baseline_mae(training_rows(spark, data_dir))


def backtest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.backtest_baseline(C.ohlcv(clean_trades(spark, data_dir), 60), HORIZON_SECONDS)


def data_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.data_drift(indicator_table(spark, data_dir, I.config_for(D.DRIFT_FEATURES)))


def signal_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the mix of trading signals of each pair has changed between the halves of its rows."""
    names = ["sma_7", "sma_21", "ema_7", "ema_21", "rsi_14", "macd", "bb_upper"]
    rows = indicator_table(spark, data_dir, I.config_for(names))
    views = {"rsi_signal": S.rsi_signals, "macd_trend": S.macd_signals, "bb_position": S.bbands_position, "trend": S.trend_analysis}
    key = ["pair", "window_start_ms"]
    labels = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [view(rows).select(*key, name) for name, view in views.items()], rows.select(key))
    return D.categorical_drift(labels.groupBy(*key).agg(*[F.max(name).alias(name) for name in views]), list(views))


def _with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    candles = minute_candles(spark, data_dir).select("pair", "window_start_ms", "close")
    return X.target_lead(candles, HORIZON_SECONDS)


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.target_drift(_with_target(spark, data_dir))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.drift_report(data_drift(spark, data_dir), target_drift(spark, data_dir))


def retrain_check(spark: SparkSession, data_dir: str, baseline: DataFrame | None = None) -> DataFrame:
    """Drift and errors of every pair's five-minute model, and whether to train it again."""
    matched = matched_predictions(spark, data_dir)
    matched = matched.filter(F.col("model_name") == P.model_name(F.col("pair"), 60, HORIZON_SECONDS))
    return D.retrain_check(data_drift(spark, data_dir), target_drift(spark, data_dir), matched, baseline)
