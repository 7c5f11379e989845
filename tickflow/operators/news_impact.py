"""Whether prices move the way the news says."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.scalars import pair_to_coin
from tickflow.operators.keys import running_max

DAY_MS = 86_400_000
MINUTE_MS = 60_000


def prices_at(candles: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (pair, at_ms, ...) with ``price``: the close of the pair's latest candle that had ended by then.

    Candles and questions go through time together, a day of a pair at a time, so neither
    is paired with all of the other. Without an earlier candle the price is null.
    """
    others = [c for c in asked.columns if c not in ("pair", "at_ms")]
    last = F.struct(F.col("window_end_ms").alias("end"), "close")
    # At equal times a candle comes before a question.
    known = candles.select("pair", (F.col("window_end_ms") * 2).alias("turn"), last.alias("last"))
    questions = asked.select("pair", (F.col("at_ms") * 2 + 1).alias("turn"), "at_ms", F.struct(*others).alias("rest"))
    both = known.unionByName(questions, allowMissingColumns=True)
    latest = running_max(both, "pair", "turn", "last", 2 * DAY_MS, "latest").where("rest is not null")
    return latest.select("pair", "at_ms", "rest.*", F.col("latest.close").alias("price"))


def news_impact(candles: DataFrame, sentiment: DataFrame, horizons: Sequence[int] = (5, 15, 60, 240)) -> DataFrame:
    """Each pair's price change before and after scored news: (pair, horizon_min, n, mean_before, mean_after, hit_share).

    Changes are counted in the direction of the score (1 or -1). ``hit_share`` is the share of
    scores after which the price moved that way. Scores whose horizon begins before the pair's
    first candle, or ends after the newest of all, are left out.
    """
    pairs = candles.select("pair").distinct().withColumn("coin", pair_to_coin(F.col("pair")))
    horizon = F.explode(F.array(*[F.lit(h).cast("int") for h in horizons]))
    scores = sentiment.join(pairs, "coin").select("pair", "timestamp_ms", "score", horizon.alias("horizon_min"))
    newest = candles.agg(F.max("window_end_ms").alias("newest"))
    length = F.col("horizon_min") * MINUTE_MS
    scores = scores.join(F.broadcast(newest), F.col("timestamp_ms") + length <= F.col("newest")).drop("newest")

    asked = scores.withColumn("side", F.explode(F.array(*[F.lit(s) for s in (-1, 0, 1)])))
    priced = prices_at(candles, asked.withColumn("at_ms", F.col("timestamp_ms") + F.col("side") * length))
    price = {name: F.max(F.when(F.col("side") == side, F.col("price"))).alias(name) for name, side in (("p0", -1), ("p1", 0), ("p2", 1))}
    moves = priced.groupBy("pair", "horizon_min", "timestamp_ms", "score").agg(*price.values()).where("p0 is not null")
    before, after = F.col("score") * (F.col("p1") / F.col("p0") - 1), F.col("score") * (F.col("p2") / F.col("p1") - 1)
    return moves.groupBy("pair", "horizon_min").agg(
        F.count("*").alias("n"), F.avg(before).alias("mean_before"), F.avg(after).alias("mean_after"),
        F.avg((after > 0).cast("double")).alias("hit_share"),
    )
