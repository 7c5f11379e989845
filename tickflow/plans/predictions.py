"""Prediction table, API reads, export and evaluation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import candles as C
from tickflow.operators import predictions as P
from tickflow.operators import drift as D
from tickflow.plans.market import DEFAULT_PAIR, clean_trades
from tickflow.session import run_folder, use_utc
from tickflow.sources.sinks import write_csv
from tickflow.sources.stored import keep
from tickflow.sources.tables import read_table


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return P.upsert_predictions(read_table(spark, data_dir, "prediction_log"))


def upsert_predictions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return keep(prediction_table(spark, data_dir), "predictions", store)


def latest_prediction(spark: SparkSession, data_dir: str, pair: str = DEFAULT_PAIR) -> DataFrame:
    return P.latest_prediction(prediction_table(spark, data_dir), pair)


def latest_predictions_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.latest_predictions_all(prediction_table(spark, data_dir))


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.recent_predictions(prediction_table(spark, data_dir), 10)


def export_predictions_24h(spark: SparkSession, data_dir: str, now_ms: int | None = None,
                           path: str | None = None) -> DataFrame:
    """The last 24 h of predictions, written to ``path`` as CSV files with a header.

    Without ``path``, a new folder under the checkpoint folder is taken.
    """
    rows = P.predictions_24h(prediction_table(spark, data_dir), now_ms)
    write_csv(rows, path or run_folder(spark, "export"))
    return rows


def matched_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    candles = C.ohlcv(clean_trades(spark, data_dir), 60)
    return P.matched_predictions(prediction_table(spark, data_dir), candles)


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.prediction_accuracy(matched_predictions(spark, data_dir))


def prediction_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.prediction_band(prediction_table(spark, data_dir))


def performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.performance(matched_predictions(spark, data_dir))


def version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which version of each model should serve, by its errors on the same predictions."""
    candles = C.ohlcv(clean_trades(spark, data_dir), 60)
    return P.version_comparison(read_table(spark, data_dir, "prediction_log"), candles)


def conformal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    candles = C.ohlcv(clean_trades(spark, data_dir), 60)
    return P.conformal_intervals(P.realised_prices(prediction_table(spark, data_dir), candles))
