"""News normalisation, the poller's mark, and model-answer parsing."""

from __future__ import annotations

from tickflow.operators import news as N
from tickflow.schemas import NEWS_FEED, SENTIMENT_ANSWERS


def _posts(spark, rows):
    full = [(i, k, t, p, p, ({"description": d, "image": None} if d is not None else None), [], None, poll)
            for i, k, t, p, d, poll in rows]
    return spark.createDataFrame(full, NEWS_FEED)


def test_news_table_and_incremental_mark(spark):
    rows = [
        (1, "news", "A", "2024-01-01T00:00:00Z", "a", 100),
        (1, "news", "A edited", "2024-01-01T00:00:00Z", "a", 200),
        (2, "news", "B", "2024-01-01T00:05:00.123456+00:00", None, 100),
        (3, "media", "C", "2024-01-01T00:06:00Z", "c", 100),
        (4, "news", "D", "2024-01-01T00:03:00.250Z", "d", 200),   # older than the mark: lost
        (5, "news", "E", "2024-01-01T00:09:00Z", "e", 200),
    ]
    feed = _posts(spark, rows)
    table = {r.id: r for r in N.news_table(feed).collect()}
    assert set(table) == {1, 2, 4, 5}
    assert table[1].title == "A edited" and table[2].description is None
    assert table[2].timestamp_ms == 1704067500123 and table[4].timestamp_ms == 1704067380250
    kept = sorted((r.id, r.polled_ms) for r in N.news_incremental(feed).collect())
    assert kept == [(1, 100), (2, 100), (5, 200)]


def test_parse_answers_checks_json_types(spark):
    # Model answers made up for the test, including malformed ones.
    answers = [
        (1, 10, "m", 5, '{"scores":[{"coin":"btc","score":1},{"coin":" eth","score":"-1"},{"coin":"","score":1},'
                        '{"coin":"x","score":2},{"coin":null,"score":1},{"coin":"y","score":"1.0"},'
                        '{"coin":"z","score":1.0},{"coin":"btc","score":-1}],"reason":"r"}'),
        (2, 11, "m", 5, '```json\n{"scores":[{"coin":"a","score":1}]}\n```'),
        (3, 12, "m", 5, '{"scores":[{"coin":"a","score":1}'),
        (4, 13, "m", 5, ''),
        (5, 14, "m", 5, '  {"scores":[{"coin":"q","score":-1}]}  '),
        (6, 15, "m", 5, '{"scores":[]}'),
        (7, 16, "m", 5, '{"scores":[{"coin":"a","score":1}]} trailing'),
    ]
    df = spark.createDataFrame(answers, SENTIMENT_ANSWERS)
    got = sorted((r.answer_id, r.coin, r.score) for r in N.parse_sentiment(df).collect())
    assert got == [(1, " ETH", -1), (1, "BTC", -1), (1, "BTC", 1), (1, "Z", 1), (5, "Q", -1)]


def test_sentiment_table_uses_latest_answer(spark):
    news = spark.createDataFrame([(10, "T", None, "x", 1000), (11, "  ", None, "x", 2000)],
                                 "id bigint, title string, description string, published_at string, timestamp_ms bigint")
    parsed = spark.createDataFrame(
        [(1, 10, 50, 0, "BTC", 1), (2, 10, 60, 0, "BTC", -1), (2, 10, 60, 1, "ETH", 1), (3, 11, 70, 0, "BTC", 1)],
        "answer_id bigint, news_id bigint, answered_ms bigint, pos int, coin string, score int")
    got = sorted((r.coin, r.timestamp_ms, r.score) for r in N.news_sentiment(news, parsed).collect())
    assert got == [("BTC", 1000, -1), ("ETH", 1000, 1)]


def test_keyword_scorer_reads_whole_text(spark):
    # Posts made up for the test.
    body = "filler " * 5000 + "the token hack led to a crash and a lawsuit"
    posts = spark.createDataFrame(
        [(1, "Coin surges to record high", "Analysts see a rally", 1000, [("btc", "Bitcoin")]),
         (2, "Quiet day", body, 2000, [("eth", "Ethereum"), ("ETH ", "dup"), ("sol", "Solana")]),
         (3, "  ", "surge surge", 3000, [("btc", "Bitcoin")]),
         (4, "Flat news", "nothing to see", 4000, [("btc", "Bitcoin")])],
        "id bigint, title string, description string, timestamp_ms bigint, "
        "currencies array<struct<code string, title string>>")
    got = sorted((r.id, r.coin, r.score) for r in N.score_news(posts).collect())
    assert got == [(1, "BTC", 1), (2, "ETH", -1), (2, "SOL", -1)]


def test_news_features_know_only_the_past(spark):
    """Made-up posts and answers: retries, two posts at one time, an answer before its post, and a day's end."""
    day = 86_400_000
    posts = [(1, 1_000), (2, 1_000), (3, 5_000), (4, 90_000)]
    answers = [
        (1, 1, 2_000, 0, "AAA", 1), (1, 1, 2_000, 1, "AAA", -1), (2, 1, 70_000, 0, "BBB", 1),  # the retry drops AAA
        (3, 2, 60_000, 0, "AAA", 1), (4, 3, 4_000, 0, "AAA", 1), (5, 4, 90_000, 0, "AAA", -1), (6, 4, 90_000, 0, "AAA", 1),
        (7, 2, 200_000, 0, "AAA", -1), (8, 9, 1, 0, "AAA", 1),
    ]
    news = spark.createDataFrame([(i, "t", ms) for i, ms in posts], "id long, title string, timestamp_ms long")
    parsed = spark.createDataFrame(answers, "answer_id long, news_id long, answered_ms long, pos int, coin string, score int")
    ends = [1_000, 2_000, 4_999, 5_000, 60_000, 70_000, 89_999, 90_000, 200_000, day + 999, day + 1_000, day + 5_000, day + 90_000]
    candles = spark.createDataFrame([(p, e - 60_000, e) for p in ("AAAUSDT", "AAAUSD", "BBBUSD", "CCCUSDT") for e in ends], "pair string, window_start_ms long, window_end_ms long")
    found = {(r.pair, r.window_start_ms + 60_000): tuple(r)[2:] for r in N.news_features(candles, N.score_periods(news, parsed)).collect()}
    assert len(found) == 4 * len(ends)
    for end in ends:
        table = N.news_sentiment(news.where(f"timestamp_ms <= {end}"), parsed.where(f"answered_ms <= {end}"))
        wanted = {r.coin: tuple(r)[1:] for r in N.sentiment_24h(table, end).collect()}
        for pair, coin in (("AAAUSDT", "AAA"), ("AAAUSD", "AAA"), ("BBBUSD", "BBB"), ("CCCUSDT", "CCC")):
            assert found[pair, end] == wanted.get(coin, (None, 0, 0, 0)), (pair, end)
