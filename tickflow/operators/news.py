"""News posts and their sentiment.

* ``news_table``: news-kind posts, one row per id, the latest poll's version.
* ``news_incremental``: the poller's high-water-mark de-duplication.
* ``parse_answers``: the scoring model's JSON answers as (coin, score) rows,
  using Spark's VARIANT type so that JSON types are checked (a score must be
  the number or the text -1 / 1; the coin a non-empty string).
* ``news_sentiment``: answers joined to posts and kept keyed (coin, timestamp_ms).
* ``score_news``: a built-in keyword scorer (and a hook for a custom one).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.scalars import ms_from_iso, pair_to_coin, strip_ws
from tickflow.operators.keys import latest_by_key, running_max, running_sum

DAY_MS = 86_400_000


def news_posts(feed: DataFrame) -> DataFrame:
    """News-kind posts normalised, every poll's copy kept (with polled_ms)."""
    return feed.filter(F.col("kind") == "news").select(
        "id",
        "title",
        F.col("metadata.description").alias("description"),
        "published_at",
        ms_from_iso(F.col("published_at")).alias("timestamp_ms"),
        "polled_ms",
    )


def news_table(feed: DataFrame) -> DataFrame:
    """One row per post id: the version of the latest poll."""
    out = latest_by_key(news_posts(feed), ["id"], ["polled_ms"])
    return out.select("id", "title", "description", "published_at", "timestamp_ms")


def news_messages(news: DataFrame) -> DataFrame:
    """Posts as JSON messages of the news topic (key 'news')."""
    value = F.to_json(F.struct(*[F.col(c) for c in news.columns]))
    return news.select(F.lit("news").alias("key"), value.alias("value"))


def news_incremental(feed: DataFrame) -> DataFrame:
    """Replay the poller's mark: polls in polled_ms order, a post is kept when
    it is newer than the largest time seen in earlier polls.

    The mark before each poll is a running max over the small per-poll table
    (one row per poll), computed in day chunks.
    """
    posts = news_posts(feed)
    polls = posts.groupBy("polled_ms").agg(F.max("timestamp_ms").alias("_poll_max"))
    marks = running_max(polls, [], "polled_ms", "_poll_max", DAY_MS, "_mark_after", exclusive=True)
    kept = posts.join(marks.select("polled_ms", F.col("_mark_after").alias("_mark")), "polled_ms")
    kept = kept.filter(F.col("_mark").isNull() | (F.col("timestamp_ms") > F.col("_mark")))
    return kept.select("id", "polled_ms", "timestamp_ms", "title")


# JSON types that count as numbers in an answer.
_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def parse_answers(answers: DataFrame) -> DataFrame:
    """Valid (coin, score) elements of the model answers.

    An answer must be a JSON object (fenced, truncated, empty or trailing text
    gives nothing); each element of ``scores`` is valid when its coin is a
    non-empty string and its score the number -1 / 1 or the text "-1" / "1".
    Carries answered_ms and the element position for later tie-breaks.
    """
    text = F.col("answer")
    whole = text.rlike(r"^\s*\{[\s\S]*\}\s*$")
    v = F.when(whole, F.try_parse_json(text))
    scores = F.when(
        F.schema_of_variant(v).startswith("OBJECT"),
        F.try_variant_get(v, "$.scores", "array<variant>"),
    )
    elems = answers.select(
        "answer_id", "news_id", "answered_ms", F.posexplode(scores).alias("pos", "e")
    )
    coin_v = F.variant_get(F.col("e"), "$.coin", "variant")
    score_v = F.variant_get(F.col("e"), "$.score", "variant")
    coin = F.try_variant_get(F.col("e"), "$.coin", "string")
    score_type = F.schema_of_variant(score_v)
    score_txt = F.try_variant_get(F.col("e"), "$.score", "string")
    score_num = F.try_variant_get(F.col("e"), "$.score", "double")
    score = (
        F.when((score_type == "STRING") & score_txt.isin("1", "-1"), score_txt.cast("int"))
        .when(score_type.rlike(_NUMERIC) & score_num.isin(1.0, -1.0), score_num.cast("int"))
    )
    valid = (F.schema_of_variant(coin_v) == "STRING") & (coin != "") & score.isNotNull()
    return elems.filter(valid).select(
        "answer_id", "news_id", "answered_ms", "pos",
        F.upper(coin).alias("coin"), score.alias("score"),
    )


def parse_sentiment(answers: DataFrame) -> DataFrame:
    """Answers as (answer_id, news_id, coin, score) rows."""
    return parse_answers(answers).select("answer_id", "news_id", "coin", "score")


def news_sentiment(news: DataFrame, parsed: DataFrame) -> DataFrame:
    """The news-sentiment table keyed (coin, timestamp_ms).

    A post uses its latest answer (answered_ms, then answer_id); rows sharing a
    key keep the latest answer's, then the last element of that answer.
    """
    titled = news.filter(strip_ws(F.coalesce(F.col("title"), F.lit(""))) != "").select(
        F.col("id").alias("news_id"), "timestamp_ms"
    )
    joined = parsed.join(titled, "news_id")
    # The latest answer of each post, as an aggregate (map-side combine, so a
    # post with very many answers still spreads), joined back by post.
    best = joined.groupBy("news_id").agg(F.max(F.struct("answered_ms", "answer_id")).alias("_best"))
    chosen = joined.join(best, "news_id").filter(
        (F.col("answered_ms") == F.col("_best.answered_ms")) & (F.col("answer_id") == F.col("_best.answer_id"))
    )
    out = latest_by_key(
        chosen.select("coin", "timestamp_ms", "score", "answered_ms", "answer_id", "pos"),
        ["coin", "timestamp_ms"],
        ["answered_ms", "answer_id", "pos"],
    )
    return out.select("coin", "timestamp_ms", "score")


def _one_row_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def sentiment_24h(sentiment: DataFrame, now_ms: int | None = None) -> DataFrame:
    """Per coin: mean score and bullish / bearish / total counts in the 24 h
    before ``now_ms`` (default: the newest row's time)."""
    if now_ms is None:
        rows = _one_row_join(sentiment, sentiment.agg(F.max("timestamp_ms").alias("_now")))
    else:
        rows = sentiment.withColumn("_now", F.lit(now_ms))
    recent = rows.filter(F.col("timestamp_ms") > F.col("_now") - F.lit(DAY_MS))
    return recent.groupBy("coin").agg(
        F.avg("score").alias("avg_sentiment"),
        F.count(F.when(F.col("score") > 0, 1)).alias("bullish_count"),
        F.count(F.when(F.col("score") < 0, 1)).alias("bearish_count"),
        F.count(F.lit(1)).alias("total_count"),
    )


def score_periods(news: DataFrame, parsed: DataFrame) -> DataFrame:
    """From when until before when each score stood in the news-sentiment table: (coin, timestamp_ms, since, until, score).

    A post's answer stands until the next one to that post, and of rows with one key the
    one that ``news_sentiment`` would keep at that time.
    """
    titled = news.filter(strip_ws(F.coalesce(F.col("title"), F.lit(""))) != "").select(F.col("id").alias("news_id"), "timestamp_ms")
    joined = parsed.join(titled, "news_id")
    answers = joined.select("news_id", "answered_ms", "answer_id").distinct()
    later = F.lead("answered_ms").over(Window.partitionBy("news_id").orderBy("answered_ms", "answer_id"))
    rows = joined.join(answers.withColumn("until", F.coalesce(later, F.lit(2**62))), ["news_id", "answered_ms", "answer_id"])
    rows = rows.withColumn("since", F.greatest("answered_ms", "timestamp_ms")).where("since < until")
    versions = F.array_sort(F.collect_list(F.struct("answered_ms", "answer_id", "pos", "since", "until", "score")))
    keyed = rows.groupBy("coin", "timestamp_ms").agg(versions.alias("v"))
    times = F.array_sort(F.array_distinct(F.concat(F.transform("v", lambda v: v.since), F.transform("v", lambda v: v.until))))
    periods = keyed.withColumn("t", times).withColumn("i", F.explode(F.sequence(F.lit(0), F.size("t") - 2)))
    since, until = F.get("t", F.col("i")), F.get("t", F.col("i") + 1)
    standing = F.filter("v", lambda v: (v.since <= F.col("since")) & (v.until > F.col("since")))
    periods = periods.withColumns({"since": since, "until": until}).withColumn("score", F.element_at(F.when(F.size(standing) > 0, standing), -1).score)
    return periods.where("score is not null").select("coin", "timestamp_ms", "since", "until", "score")


def news_features(candles: DataFrame, periods: DataFrame) -> DataFrame:
    """Each candle with its coin's scores of the 24 hours before its end, as known at that moment.

    A score enters the coin's running totals when it was known and leaves them when it was
    replaced or a day old, so no candle is ever paired with single scores.
    """
    kept = periods.withColumn("until", F.least("until", F.col("timestamp_ms") + DAY_MS)).where("since < until")
    moves = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    moves = kept.withColumn("m", F.explode(moves)).where(F.col("m.at") < 2**61)
    sums = {"score": F.col("score"), "bullish": (F.col("score") > 0).cast("int"), "bearish": (F.col("score") < 0).cast("int"), "total": F.lit(1)}
    # At one moment, scores come before candles.
    moves = moves.groupBy("coin", (F.col("m.at") * 2).alias("at")).agg(*[F.sum(c * F.col("m.sign")).alias(n) for n, c in sums.items()])
    ends = candles.select(pair_to_coin(F.col("pair")).alias("coin"), (F.col("window_end_ms") * 2 + 1).alias("at"), "pair", "window_start_ms")
    both = moves.unionByName(ends, allowMissingColumns=True).fillna(0, list(sums))
    known = running_sum(both, "coin", "at", list(sums), 2 * DAY_MS, [f"_{n}" for n in sums]).where("window_start_ms is not null")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    return known.select(
        "pair", "window_start_ms", F.try_divide(F.col("_score").cast("double"), F.col("_total")).alias("avg_sentiment"),
        count("_bullish").alias("bullish_count"), count("_bearish").alias("bearish_count"), count("_total").alias("total_count"),
    )


def news_stats(news: DataFrame) -> DataFrame:
    """Total posts and distinct UTC days with posts."""
    day = F.floor(F.col("timestamp_ms") / F.lit(DAY_MS))
    return news.agg(
        F.count(F.lit(1)).alias("total_news"),
        F.count_distinct(day).alias("days_collected"),
    )


def latest_sentiment(sentiment: DataFrame) -> DataFrame:
    """Newest score per coin."""
    out = latest_by_key(sentiment.select("coin", "timestamp_ms", "score"), ["coin"], ["timestamp_ms"])
    return out.select("coin", "score", "timestamp_ms")


# Keyword lexicon of the built-in scorer (lower-case word stems).
BULLISH_WORDS = [
    "surge", "surges", "rally", "rallies", "gain", "gains", "soar", "soars", "bull", "bullish",
    "jump", "jumps", "rise", "rises", "record", "breakout", "upgrade", "adoption", "approval",
    "approved", "partnership", "growth", "high", "highs", "buy", "inflow", "inflows",
]
BEARISH_WORDS = [
    "crash", "crashes", "plunge", "plunges", "drop", "drops", "fall", "falls", "bear", "bearish",
    "slump", "decline", "declines", "hack", "hacked", "exploit", "ban", "lawsuit", "fraud",
    "selloff", "sell", "outflow", "outflows", "low", "lows", "downgrade", "loss", "losses",
]


def news_text(news: DataFrame) -> Column:
    """Text a scorer reads: title, a blank line, then the description."""
    return F.concat_ws("\n\n", F.col("title"), F.coalesce(F.col("description"), F.lit("")))


def score_news(posts: DataFrame, scorer: Callable | None = None) -> DataFrame:
    """Score each post per tagged coin as bullish (+1) or bearish (-1).

    ``posts`` needs id, title, description, timestamp_ms and currencies. Posts
    with an empty title give no rows. The built-in scorer counts lexicon words
    over the whole text with JVM expressions; a coin gets a row only when the
    counts differ. ``scorer`` may instead be a function over an iterator of
    pandas frames (id, coin, text) returning (id, coin, score, reason) frames,
    applied with ``mapInPandas``.
    """
    titled = posts.filter(strip_ws(F.coalesce(F.col("title"), F.lit(""))) != "")
    coins = F.array_distinct(
        F.filter(
            F.transform(F.coalesce(F.col("currencies"), F.array()), lambda c: F.upper(strip_ws(c["code"]))),
            lambda c: c.isNotNull() & (c != ""),
        )
    )
    base = titled.select(
        "id", "timestamp_ms", news_text(titled).alias("text"), F.explode(coins).alias("coin")
    )
    if scorer is not None:
        schema = "id bigint, coin string, score int, reason string"
        scored = base.select("id", "coin", "text").mapInPandas(scorer, schema)
        return scored.join(base.select("id", "coin", "timestamp_ms"), ["id", "coin"])
    words = F.split(F.lower(F.col("text")), r"[^\p{L}\p{N}]+")
    bull = F.size(F.filter(words, lambda w: w.isin(*BULLISH_WORDS)))
    bear = F.size(F.filter(words, lambda w: w.isin(*BEARISH_WORDS)))
    scored = base.withColumn("_bull", bull).withColumn("_bear", bear)
    scored = scored.filter(F.col("_bull") != F.col("_bear"))
    return scored.select(
        "id", "coin",
        F.when(F.col("_bull") > F.col("_bear"), 1).otherwise(-1).cast("int").alias("score"),
        F.format_string("bullish words %d, bearish words %d", F.col("_bull"), F.col("_bear")).alias("reason"),
        "timestamp_ms",
    )
