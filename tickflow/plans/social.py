"""Social-metrics jobs and reads."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import social as S
from tickflow.session import run_folder, use_utc
from tickflow.sources.sinks import write_messages
from tickflow.sources.stored import keep
from tickflow.sources.tables import read_table

DEFAULT_COIN = "ORBX"


def social_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics table keyed (coin, time_ms)."""
    use_utc(spark)
    return S.social_metrics(read_table(spark, data_dir, "social_responses"))


def social_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The metrics table, upserted in ``store``; each row is published in ``store``/metrics-topic."""
    store = store or run_folder(spark, "social_ingest")
    metrics = keep(social_table(spark, data_dir), "social_metrics", store)
    write_messages(S.metric_messages(metrics), f"{store}/metrics-topic", "overwrite")
    return metrics


def flatten_social(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return S.flatten_social(read_table(spark, data_dir, "social_responses"))


def flatten_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return S.flatten_topic(read_table(spark, data_dir, "social_responses"))


def latest_social(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.latest_social(social_table(spark, data_dir))


def coins_list(spark: SparkSession, data_dir: str, sort_field: str = "galaxy_score",
               descending: bool = True, limit: int = 10) -> DataFrame:
    return S.coins_list(latest_social(spark, data_dir), sort_field, descending, limit)


def series_range(spark: SparkSession, data_dir: str, coin: str = DEFAULT_COIN,
                 start: int | None = None, end: int | None = None, interval: str = "1w") -> DataFrame:
    return S.series_range(social_table(spark, data_dir), coin, start, end, interval)


def scan_social_horizon(spark: SparkSession, data_dir: str, coin: str = DEFAULT_COIN,
                        now_ms: int | None = None, days: int = 30) -> DataFrame:
    """One coin's metrics over the last ``days``; ``now_ms`` defaults to the
    newest time of all metrics. A missing source gives an empty frame."""
    try:
        metrics = social_table(spark, data_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # The source table does not exist (yet): no metrics.
        return S.scan_social_horizon(None, coin, 0, days, spark=spark)
    if now_ms is None:
        newest = metrics.agg(F.max("time_ms").alias("_now")).withColumn("_one", F.lit(1))
        rows = metrics.withColumn("_one", F.lit(1)).join(F.broadcast(newest), "_one")
        return S.scan_social_horizon(rows, coin, F.col("_now"), days)
    return S.scan_social_horizon(metrics, coin, now_ms, days)


def social_messages_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics topic: one JSON message per metrics row, key 'coin:time'."""
    return S.metric_messages(social_table(spark, data_dir))
