"""Data-quality jobs over candles and indicator rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import quality as Q
from tickflow.plans.market import candle_upsert, indicator_table

APPROX_ACCURACY = 10_000


def check_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_ohlcv(candle_upsert(spark, data_dir))


def check_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_indicators(indicator_table(spark, data_dir))


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.price_ranges(candle_upsert(spark, data_dir))


def indicator_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.indicator_ranges(indicator_table(spark, data_dir))


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.outliers_iqr(indicator_table(spark, data_dir))


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.remove_outliers(indicator_table(spark, data_dir)).select("pair", "window_start_ms", "close")


def outlier_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before/after outlier removal, removed share, warning above 5 %."""
    ind = indicator_table(spark, data_dir)
    return Q.removal_report(ind, Q.remove_outliers(ind))


def iqr_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate outlier bounds of every numeric column of the indicator table."""
    table = indicator_table(spark, data_dir)
    return Q.iqr_bounds(table, [c for c in table.columns if c != "pair"], approx_accuracy=APPROX_ACCURACY)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quality_report(indicator_table(spark, data_dir))


def schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.schema_validation(Q.check_ohlcv(candle_upsert(spark, data_dir)))


def feature_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.feature_completeness(indicator_table(spark, data_dir))
