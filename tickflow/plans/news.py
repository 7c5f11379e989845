"""News and sentiment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import candles as C
from tickflow.operators import news as N
from tickflow.operators.keys import latest_by_key
from tickflow.operators.news_impact import news_impact as impact_of_news
from tickflow.plans.market import clean_trades
from tickflow.session import materialize, run_folder, use_utc
from tickflow.sources.sinks import write_messages
from tickflow.sources.stored import keep
from tickflow.sources.tables import read_table


def news_table(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return N.news_table(read_table(spark, data_dir, "news_feed"))


def news_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The news table, upserted in ``store``; each post is published in ``store``/news-topic."""
    store = store or run_folder(spark, "news_ingest")
    posts = keep(news_table(spark, data_dir), "news", store)
    write_messages(N.news_messages(posts), f"{store}/news-topic", "overwrite")
    return posts


def news_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return N.news_incremental(read_table(spark, data_dir, "news_feed"))


def parse_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return N.parse_sentiment(read_table(spark, data_dir, "sentiment_answers"))


def sentiment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The news-sentiment table keyed (coin, timestamp_ms)."""
    use_utc(spark)
    parsed = N.parse_answers(read_table(spark, data_dir, "sentiment_answers"))
    return N.news_sentiment(news_table(spark, data_dir), parsed)


def news_sentiment(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return keep(sentiment_table(spark, data_dir), "news_sentiment", store)


def score_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built-in keyword scoring of every news post per tagged coin."""
    use_utc(spark)
    feed = read_table(spark, data_dir, "news_feed")
    posts = N.news_table(feed).join(
        latest_by_key(feed.select("id", "polled_ms", "currencies"), ["id"], ["polled_ms"])
        .select("id", "currencies"),
        "id",
    )
    return N.score_news(posts)


def sentiment_24h(spark: SparkSession, data_dir: str, now_ms: int | None = None) -> DataFrame:
    return N.sentiment_24h(sentiment_table(spark, data_dir), now_ms)


def news_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade-built candle with its coin's news sentiment of the last 24 hours, without look-ahead."""
    parsed = N.parse_answers(read_table(spark, data_dir, "sentiment_answers"))
    periods = materialize(N.score_periods(news_table(spark, data_dir), parsed))
    return N.news_features(materialize(C.ohlcv(clean_trades(spark, data_dir), 60)), periods)


def news_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's price change around scored news, over four horizons."""
    candles = materialize(C.ohlcv(clean_trades(spark, data_dir), 60))
    return impact_of_news(candles, sentiment_table(spark, data_dir))


def news_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.news_stats(news_table(spark, data_dir))


def latest_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.latest_sentiment(sentiment_table(spark, data_dir))


def news_messages_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The news topic: one JSON message per post of the news table, key 'news'."""
    return N.news_messages(news_table(spark, data_dir))
