"""Model features: calendar features, social features, target, training frame.

Lags, rolling frames and the look-ahead target are row-based per pair (a
"1h" lag is one candle earlier, as the models were trained), and all of them
are computed in one ``with_lookaround`` pass so that no window spans a whole
pair.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.scalars import is_missing, pair_to_coin
from tickflow.operators.keys import first_by_key, row_index, with_lookaround
from tickflow.session import materialize

_log = logging.getLogger(__name__)

HOUR_MS = 3_600_000
DAY_SPAN = 86_400_000

# Hours (UTC) and weekdays (Monday = 0) the models treat as special.
PEAK_HOURS = (15, 16, 17)
STRONG_DAYS = (0, 2)

# Row offsets of the social lags and the rolling frame length.
SOCIAL_LAGS = (1, 2, 4)
ROLLING_ROWS = 24

# Columns of the training frame that must be present for a row to be kept.
TRAINING_FEATURES = [
    "close", "sma_7", "ema_7", "rsi_14", "macd", "hour", "day_of_week", "sentiment",
    "sentiment_lag_1h",
]
TRAIN_FRACTION = 0.8

#: The features that models take by default, besides calendar and social ones: names of candle and indicator columns.
BASE_FEATURES = [
    "open", "high", "low", "close", "volume", "window_start_ms", "sma_7", "sma_14", "sma_21", "sma_50",
    "ema_7", "ema_14", "ema_21", "ema_50", "rsi_7", "rsi_14", "rsi_21", "macd", "macd_signal", "macd_hist", "obv",
]


def time_feature_columns(ms: Column) -> dict[str, Column]:
    """Ten UTC calendar features of an epoch-ms column (needs a UTC session)."""
    ts = F.timestamp_millis(ms)
    hour = F.hour(ts)
    dow = F.weekday(ts)
    two_pi = 2 * math.pi
    return {
        "hour": hour.cast("int"),
        "day_of_week": dow.cast("int"),
        "day_of_month": F.dayofmonth(ts).cast("int"),
        "is_weekend": (dow >= 5).cast("int"),
        "is_peak_hour": hour.isin(*PEAK_HOURS).cast("int"),
        "is_strong_day": dow.isin(*STRONG_DAYS).cast("int"),
        "hour_sin": F.sin(F.lit(two_pi) * hour / 24),
        "hour_cos": F.cos(F.lit(two_pi) * hour / 24),
        "dow_sin": F.sin(F.lit(two_pi) * dow / 7),
        "dow_cos": F.cos(F.lit(two_pi) * dow / 7),
    }


def time_features(rows: DataFrame) -> DataFrame:
    """Calendar features per (pair, window_start_ms) row."""
    cols = time_feature_columns(F.col("window_start_ms"))
    return rows.select("pair", "window_start_ms", *[c.alias(n) for n, c in cols.items()])


SOCIAL_JOIN_COLUMNS = ["sentiment", "galaxy_score", "alt_rank", "interactions", "social_dominance"]


def hourly_social(metrics: DataFrame) -> DataFrame:
    """One social row per (coin, hour): the earliest point of the hour."""
    rows = metrics.select(
        "coin",
        (F.floor(F.col("time_ms") / HOUR_MS) * HOUR_MS).cast("bigint").alias("_hour"),
        "time_ms",
        *SOCIAL_JOIN_COLUMNS,
    )
    return first_by_key(rows, ["coin", "_hour"], ["time_ms"]).drop("time_ms")


def join_social(candles: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join each candle to its coin's social row of the same UTC hour."""
    keyed = candles.withColumn("_coin", pair_to_coin(F.col("pair"))).withColumn(
        "_hour", (F.floor(F.col("window_start_ms") / HOUR_MS) * HOUR_MS).cast("bigint")
    )
    social = hourly_social(metrics).withColumnRenamed("coin", "_coin")
    return keyed.join(social, ["_coin", "_hour"], "left").drop("_coin", "_hour")


def social_window_columns(w, idx) -> dict[str, Column]:
    """Row lags of sentiment / galaxy score and 24-row rolling statistics."""
    cols: dict[str, Column] = {}
    for n in SOCIAL_LAGS:
        cols[f"sentiment_lag_{n}h"] = F.lag("sentiment", n).over(w)
    for n in SOCIAL_LAGS:
        cols[f"galaxy_score_lag_{n}h"] = F.lag("galaxy_score", n).over(w)
    frame = w.rowsBetween(-(ROLLING_ROWS - 1), 0)
    cols["sentiment_mean_24h"] = F.avg("sentiment").over(frame)
    cols["sentiment_std_24h"] = F.stddev_samp("sentiment").over(frame)
    cols["interactions_mean_24h"] = F.avg("interactions").over(frame)
    return cols


SOCIAL_FEATURE_COLUMNS = SOCIAL_JOIN_COLUMNS + [
    "sentiment_lag_1h", "sentiment_lag_2h", "sentiment_lag_4h",
    "galaxy_score_lag_1h", "galaxy_score_lag_2h", "galaxy_score_lag_4h",
    "sentiment_mean_24h", "sentiment_std_24h", "interactions_mean_24h",
]


def social_features(candles: DataFrame, metrics: DataFrame) -> DataFrame:
    """Candles with their hour's social metrics, lags and rolling features."""
    joined = join_social(candles.select("pair", "window_start_ms"), metrics)
    out = with_lookaround(
        joined, "pair", "window_start_ms", social_window_columns,
        lookback=ROLLING_ROWS - 1, chunk_span=DAY_SPAN,
    )
    return out.select("pair", "window_start_ms", *SOCIAL_FEATURE_COLUMNS)


def target_lead(candles: DataFrame, horizon_seconds: int = 300, candle_seconds: int = 60) -> DataFrame:
    """Target = close of the row horizon / candle_seconds rows later in the pair."""
    steps = horizon_seconds // candle_seconds

    def cols(w, idx):
        return {"target": F.lead("close", steps).over(w)}

    out = with_lookaround(
        candles.select("pair", "window_start_ms", "close"), "pair", "window_start_ms", cols,
        lookback=0, lookahead=steps, chunk_span=DAY_SPAN,
    )
    return out.select("pair", "window_start_ms", "close", "target")


def feature_frame(indicators: DataFrame, metrics: DataFrame, horizon_seconds: int = 300,
                  candle_seconds: int = 60) -> DataFrame:
    """Indicator rows with time features, social features and the target,
    before cleaning (all pairs, all rows)."""
    steps = horizon_seconds // candle_seconds
    rows = indicators.filter(F.col("candle_seconds") == candle_seconds)
    rows = rows.withColumns(time_feature_columns(F.col("window_start_ms")))
    joined = join_social(rows, metrics)

    def cols(w, idx):
        out = social_window_columns(w, idx)
        out["target"] = F.lead("close", steps).over(w)
        return out

    return with_lookaround(
        joined, "pair", "window_start_ms", cols,
        lookback=ROLLING_ROWS - 1, lookahead=steps, chunk_span=DAY_SPAN,
    ).drop("_idx")


def incomplete(columns: list[str]) -> Column:
    """True when any of the columns, which are numbers, is null or NaN."""
    return reduce(Column.__or__, [is_missing(F.col(c).cast("double")) for c in columns], F.lit(False))


def default_features(time: bool = True, social: bool = False) -> list[str]:
    """The features models take by default, with calendar or social ones if wanted."""
    return BASE_FEATURES + list(time_feature_columns(F.lit(0))) * time + SOCIAL_FEATURE_COLUMNS * social


def select_features(frame: DataFrame, wanted: Sequence[str], required: Sequence[str] = ()) -> list[str]:
    """Those of the ``wanted`` features that ``frame`` has; a warning names the others.

    A missing one that is also ``required`` is an error.
    """
    missing = [name for name in dict.fromkeys([*wanted, *required]) if name not in frame.columns]
    if set(missing) & set(required):
        raise ValueError(f"required features are missing: {', '.join(n for n in missing if n in required)}")
    if missing:
        _log.warning("skipped features that don't exist: %s", ", ".join(missing))
    return [name for name in dict.fromkeys(wanted) if name not in missing]


def chronological_split(rows: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Number each pair's rows by time; the first floor(fraction * n) are 'train'.

    Adds ``row_idx`` (0-based) and ``n_rows`` (the pair's count).
    """
    counts = rows.groupBy("pair").agg(F.count(F.lit(1)).alias("n_rows"))
    indexed = row_index(rows, "pair", "window_start_ms", DAY_SPAN, index_as="row_idx")
    out = indexed.join(counts, "pair")
    cut = F.floor(F.col("n_rows") * F.lit(fraction))
    return out.withColumn("split", F.when(F.col("row_idx") < cut, "train").otherwise("test"))


def training_frame(features: DataFrame, wanted: Sequence[str] = TRAINING_FEATURES, required: Sequence[str] = ()) -> DataFrame:
    """Rows that have all ``wanted`` features and a target, split chronologically.

    Features that ``features`` lacks are skipped with a warning, or an error if they are
    ``required``. Also adds ``close``, ``row_idx`` and ``n_rows``.
    """
    kept = select_features(features, wanted, required)
    columns = list(dict.fromkeys(["pair", "window_start_ms", "close", *kept, "target"]))
    # Stored, as the split reads the rows several times.
    complete = materialize(features.filter(~incomplete([*kept, "target"])).select(columns))
    return chronological_split(complete).select(*columns, "split", "row_idx", "n_rows")


def missing_ratio(features: DataFrame) -> DataFrame:
    """Per pair: rows, rows with a missing feature or target, their share, rows left."""
    bad = incomplete(TRAINING_FEATURES + ["target"])
    g = features.groupBy("pair").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(bad, 1)).alias("incomplete_rows"),
    )
    return g.select(
        "pair", "total_rows", "incomplete_rows",
        (F.col("incomplete_rows") / F.col("total_rows")).alias("missing_ratio"),
        (F.col("total_rows") - F.col("incomplete_rows")).alias("kept_rows"),
    )


def time_series_split(train: DataFrame, k: int = 3) -> DataFrame:
    """Expanding-window folds over each pair's train rows (numbered 0..n-1).

    With t = n div (k+1), fold i tests rows [n-(k-i)t, n-(k-i-1)t) and trains
    on every earlier row. Each row is tagged by arithmetic, no pairing.
    """
    rows = train.filter(F.col("split") == "train")
    n = F.floor(F.col("n_rows") * F.lit(TRAIN_FRACTION))  # train rows of the pair
    t = F.floor(n / (k + 1))
    i = F.col("row_idx")
    tags = []
    for fold in range(k):
        lo = n - (k - fold) * t
        hi = n - (k - fold - 1) * t
        tags.append(F.when(i < lo, F.struct(F.lit(fold).alias("fold"), F.lit("train").alias("role"))))
        tags.append(F.when((i >= lo) & (i < hi), F.struct(F.lit(fold).alias("fold"), F.lit("test").alias("role"))))
    exploded = rows.select(
        "pair", "window_start_ms", F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())).alias("f")
    )
    return exploded.select("pair", F.col("f.fold").cast("int").alias("fold"), F.col("f.role").alias("role"),
                           "window_start_ms")


def baseline_mae(train: DataFrame) -> DataFrame:
    """Naive model (predict the current close): MAE on each pair's test rows."""
    test = train.filter(F.col("split") == "test")
    return test.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("target") - F.col("close"))).alias("mae"),
    )


def backtest_baseline(candles: DataFrame, horizon_seconds: int = 300, candle_seconds: int = 60) -> DataFrame:
    """Naive model backtest per pair: RMSE % and share of rising futures."""
    lead = target_lead(candles, horizon_seconds, candle_seconds).filter(F.col("target").isNotNull())
    err2 = (F.col("close") - F.col("target")) ** 2
    return lead.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(100.0) * F.sqrt(F.avg(err2)) / F.avg("target")).alias("rmse_pct"),
        F.avg((F.col("target") > F.col("close")).cast("double")).alias("up_share"),
    )
