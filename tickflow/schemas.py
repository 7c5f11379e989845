"""Declared schemas of the platform's raw tables and of the tables it keeps.

Sources are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _fields(spec: str) -> list[StructField]:
    types = {
        "string": StringType(),
        "double": DoubleType(),
        "bigint": LongType(),
        "int": IntegerType(),
        "boolean": BooleanType(),
    }
    out = []
    for item in spec.split(","):
        name, kind = item.split()
        out.append(StructField(name, types[kind], True))
    return out


def struct(spec: str) -> StructType:
    """Build a StructType from ``"name type, name type"`` text."""
    return StructType(_fields(spec))


# Exchange aggregate-trade messages as landed by the collector.
TRADE_FEED = struct(
    "agg_id bigint, symbol string, price string, quantity string, trade_ms bigint, "
    "buyer_maker boolean, event_type string, event_ms bigint, source string, received_ms bigint"
)

# Candle messages of the live ("candles") and backfill ("candles_historical") topics.
CANDLE_UPDATES = struct(
    "pair string, open double, high double, low double, close double, volume double, "
    "window_start_ms bigint, window_end_ms bigint, candle_seconds int, topic string, emitted_ms bigint"
)

SOCIAL_CONFIG = struct(
    "coin string, topic string, id string, name string, symbol string, interval string, "
    "start bigint, end bigint, bucket string, generated bigint"
)

SOCIAL_POINT = struct(
    "time bigint, alt_rank int, circulating_supply double, close double, galaxy_score double, "
    "high double, low double, market_cap double, market_dominance double, open double, "
    "social_dominance double, volume_24h double, contributors_active bigint, "
    "contributors_created bigint, interactions bigint, posts_active bigint, posts_created bigint, "
    "sentiment double, spam bigint"
)

# One row per social-metrics API answer for a coin or a topic.
SOCIAL_RESPONSES = StructType(
    _fields("request_id bigint, kind string, requested string, fetched_ms bigint")
    + [
        StructField("config", SOCIAL_CONFIG, True),
        StructField("data", ArrayType(SOCIAL_POINT, True), True),
    ]
)

# Raw news posts, one row per post per poll.
NEWS_FEED = StructType(
    _fields("id bigint, kind string, title string, published_at string, created_at string")
    + [
        StructField("metadata", struct("description string, image string"), True),
        StructField("currencies", ArrayType(struct("code string, title string"), True), True),
        StructField("source", struct("title string, domain string"), True),
        StructField("polled_ms", LongType(), True),
    ]
)

# Raw answers of the news-scoring model.
SENTIMENT_ANSWERS = struct(
    "answer_id bigint, news_id bigint, model string, answered_ms bigint, answer string"
)

# Prediction writes of the price models (an upsert changelog).
PREDICTION_LOG = struct(
    "pair string, ts_ms bigint, model_name string, predicted_price double, model_version string, "
    "predicted_ts_ms bigint, written_ms bigint"
)

RAW_TABLES = {
    "trade_feed": TRADE_FEED,
    "candle_updates": CANDLE_UPDATES,
    "social_responses": SOCIAL_RESPONSES,
    "news_feed": NEWS_FEED,
    "sentiment_answers": SENTIMENT_ANSWERS,
    "prediction_log": PREDICTION_LOG,
}

# Kept tables.
CANDLE_COLUMNS = [
    "pair", "open", "high", "low", "close", "volume",
    "window_start_ms", "window_end_ms", "candle_seconds",
]
CANDLE_KEY = ["pair", "window_start_ms", "candle_seconds"]
PREDICTION_COLUMNS = [
    "pair", "ts_ms", "model_name", "predicted_price", "model_version", "predicted_ts_ms",
]
PREDICTION_KEY = ["pair", "ts_ms", "model_name"]
SOCIAL_METRICS = [
    ("sentiment", "double"), ("galaxy_score", "double"), ("alt_rank", "int"),
    ("interactions", "bigint"), ("social_dominance", "double"), ("contributors_active", "bigint"),
    ("posts_active", "bigint"), ("spam", "bigint"), ("close", "double"),
    ("market_cap", "double"), ("volume_24h", "double"),
]
