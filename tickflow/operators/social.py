"""Social metrics: flatten API answers, keep the metrics table, read series.

An answer row holds a header (``config``) and an array of hourly points. The
metrics table keeps one row per (coin, hour); where answers overlap, the point
of the newest answer wins (largest fetched_ms, then request_id), which is a
``latest_by_key`` aggregate over the exploded points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.keys import latest_by_key
from tickflow.schemas import SOCIAL_METRICS

METRIC_NAMES = [name for name, _ in SOCIAL_METRICS]
TOPIC_METRICS = ["sentiment", "interactions", "social_dominance", "contributors_active", "posts_active"]

# Intervals of a series read, in days.
INTERVAL_DAYS = {"1d": 1, "1w": 7, "1m": 30}

DAY_MS = 86_400_000


def _points(responses: DataFrame, kind: str) -> DataFrame:
    return responses.filter(F.col("kind") == kind).select(
        "request_id", "fetched_ms", "config", F.explode("data").alias("p")
    )


def flatten_social(responses: DataFrame) -> DataFrame:
    """One row per data point of every coin answer (repeats across answers kept)."""
    pts = _points(responses, "coin")
    return pts.select(
        "request_id",
        F.col("config.coin").alias("coin"),
        F.col("p.time").alias("time"),
        (F.col("p.time") * 1000).alias("time_ms"),
        *[F.col(f"p.{m}").alias(m) for m in METRIC_NAMES],
    )


def flatten_topic(responses: DataFrame) -> DataFrame:
    """One row per data point of every topic answer, keyed by topic."""
    pts = _points(responses, "topic")
    return pts.select(
        "request_id",
        F.col("config.topic").alias("topic"),
        F.col("p.time").alias("time"),
        (F.col("p.time") * 1000).alias("time_ms"),
        *[F.col(f"p.{m}").alias(m) for m in TOPIC_METRICS],
    )


def social_metrics(responses: DataFrame) -> DataFrame:
    """The metrics table keyed (coin, time_ms): newest answer wins per point."""
    pts = _points(responses, "coin").select(
        F.col("config.coin").alias("coin"),
        F.col("p.time").alias("time"),
        (F.col("p.time") * 1000).alias("time_ms"),
        *[F.col(f"p.{m}").alias(m) for m in METRIC_NAMES],
        "fetched_ms",
        "request_id",
    )
    out = latest_by_key(pts, ["coin", "time_ms"], ["fetched_ms", "request_id"])
    return out.select("coin", "time", "time_ms", *METRIC_NAMES)


def metric_messages(metrics: DataFrame) -> DataFrame:
    """Keyed JSON messages of the metrics topic: key = 'coin:time'."""
    key = F.concat_ws(":", F.col("coin"), F.col("time").cast("string"))
    value = F.to_json(F.struct(*[F.col(c) for c in metrics.columns]))
    return metrics.select(key.alias("key"), value.alias("value"))


LATEST_SOCIAL_COLUMNS = [
    "coin", "time_ms", "sentiment", "galaxy_score", "alt_rank", "interactions",
    "social_dominance", "close",
]


def latest_social(metrics: DataFrame) -> DataFrame:
    """Newest metrics row per coin."""
    rows = metrics.select(*LATEST_SOCIAL_COLUMNS)
    return latest_by_key(rows, ["coin"], ["time_ms"]).select(*LATEST_SOCIAL_COLUMNS)


def coins_list(latest: DataFrame, sort_field: str = "galaxy_score", descending: bool = True,
               limit: int = 10) -> DataFrame:
    """Top-N coins by a metric of the latest rows; nulls last, ties by coin.

    A top-N report: the limit is the feature (Spark plans it as a TakeOrdered).
    """
    field = F.col(sort_field)
    primary = field.desc_nulls_last() if descending else field.asc_nulls_last()
    top = latest.orderBy(primary, F.col("coin").asc()).limit(limit)
    # At most ``limit`` rows reach this window.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(primary, F.col("coin").asc())).cast("int")
    )
    return ranked.select("rank", "coin", "galaxy_score", "alt_rank", "sentiment", "time_ms")


def series_range(metrics: DataFrame, coin: str, start: int | None = None,
                 end: int | None = None, interval: str = "1w") -> DataFrame:
    """One coin's series by inclusive start/end epoch seconds, or the last
    ``interval`` ending at the coin's newest point when neither bound is given."""
    rows = metrics.filter(F.col("coin") == coin)
    if start is not None:
        rows = rows.filter(F.col("time") >= start)
    if end is not None:
        rows = rows.filter(F.col("time") <= end)
    if start is None and end is None:
        days = INTERVAL_DAYS[interval]
        # One row per coin, and the rows are already one coin's.
        newest = rows.groupBy("coin").agg(F.max("time").alias("_newest"))
        rows = rows.join(F.broadcast(newest), "coin")
        rows = rows.filter(F.col("time") >= F.col("_newest") - F.lit(days * 86_400)).drop("_newest")
    return rows.select("coin", "time", "sentiment", "galaxy_score", "interactions", "close").orderBy("time")


HORIZON_COLUMNS = [
    "time_ms", "sentiment", "galaxy_score", "alt_rank", "interactions", "social_dominance",
    "contributors_active", "posts_active", "close",
]


def scan_social_horizon(metrics: DataFrame | None, coin: str, now_ms: int | Column,
                        days: int = 30, spark=None) -> DataFrame:
    """One coin's metrics over the last ``days`` before ``now_ms``, by time.

    An absent source gives an empty frame with the same schema.
    """
    if metrics is None:
        schema = "time_ms bigint, sentiment double, galaxy_score double, alt_rank int, " \
                 "interactions bigint, social_dominance double, contributors_active bigint, " \
                 "posts_active bigint, close double"
        return spark.createDataFrame([], schema)
    now = now_ms if isinstance(now_ms, Column) else F.lit(now_ms)
    rows = metrics.filter((F.col("coin") == coin) & (F.col("time_ms") > now - F.lit(days * DAY_MS)))
    return rows.select(*HORIZON_COLUMNS).orderBy("time_ms")
