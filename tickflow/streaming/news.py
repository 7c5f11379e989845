"""Streaming news and sentiment ingest.

Posts and model answers are read as two streams. Each micro-batch of posts is
appended to the post log (news-kind posts, normalised), each micro-batch of
answers is parsed into (coin, score) elements and appended to the answer log.
The news-sentiment table is then derived from both logs with the batch rules
(latest poll per post, latest answer per post, latest row per key), so an
answer that arrives long after its post, or an edited title, still ends up
in the table exactly as in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickflow.operators import news as N


def post_stream(feed_stream: DataFrame) -> DataFrame:
    """News-kind posts of a raw post stream, normalised (every poll kept)."""
    return N.news_posts(feed_stream)


def answer_stream(answer_stream_df: DataFrame) -> DataFrame:
    """Valid (coin, score) elements of a model-answer stream."""
    return N.parse_answers(answer_stream_df)


POST_SCHEMA = "id bigint, title string, description string, published_at string, timestamp_ms bigint, polled_ms bigint"
ANSWER_SCHEMA = "answer_id bigint, news_id bigint, answered_ms bigint, pos int, coin string, score int"
