"""The candle and indicator services: a topic in, a topic out."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickflow.operators import topics as O
from tickflow.schemas import CANDLE_KEY
from tickflow.session import run_folder, use_utc
from tickflow.sources.sinks import write_messages


def _serve(topic: DataFrame, schema: str, needs: list[str], compute: Callable[[DataFrame], DataFrame], out: str | None) -> DataFrame:
    """Publish what ``compute`` makes of a topic's messages in ``out``/messages and return it.

    Messages that can't be decoded go to ``out``/unreadable.
    """
    spark = use_utc(topic.sparkSession)
    out = out or run_folder(spark, "topics")
    good, bad = O.decode(topic, schema, needs)
    bad.write.mode("overwrite").parquet(f"{out}/unreadable")
    made = O.messages(compute(good))
    made.write.mode("overwrite").parquet(f"{out}/windows")
    made = spark.read.schema(made.schema).parquet(f"{out}/windows")
    write_messages(made, f"{out}/messages", "overwrite")
    return made


def candle_topic_job(trades: DataFrame, out: str | None = None) -> DataFrame:
    """One-minute candles of a topic of trade messages, the final one of each window, as keyed messages."""
    return _serve(trades, O.TRADE_MESSAGE, O.TRADE_NEEDS, O.candles_of_trades, out)


def indicator_topic_job(candles: DataFrame, out: str | None = None) -> DataFrame:
    """One-minute candles with their indicators of a topic of candle messages, as keyed messages."""
    return _serve(candles, O.CANDLE_MESSAGE, CANDLE_KEY, O.indicators_of_candles, out)
