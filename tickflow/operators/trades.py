"""Trade ingest: raw exchange messages to clean, de-duplicated trades.

The trade service converts each message field by field (``normalize_trades``).
Ingest then validates every message, sends failures to a quarantine with the
first rule they break, and keeps one message per exchange trade (pair, agg_id):
the earliest to arrive, a stream message before a polled one. A trade table
keyed like the streaming database's (pair, timestamp_ms) and the keyed JSON
messages of the trades topic are derived from the clean trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.scalars import (
    iso_from_ms,
    parse_decimal_text,
    positive_finite,
    strip_ws,
    where_computed,
)
from tickflow.operators.keys import latest_by_key

LONG_MIN = -(2**63)

# Quarantine reasons, in the order the rules are checked.
REASONS = ["empty_pair", "missing_time", "bad_price", "bad_quantity"]


def normalize_trades(feed: DataFrame) -> DataFrame:
    """One trade message per raw message (repeats kept), fields converted as sent."""
    ms = F.coalesce(F.col("trade_ms"), F.lit(0).cast("bigint"))
    return feed.select(
        F.coalesce(F.col("symbol"), F.lit("")).alias("product_id"),
        parse_decimal_text(F.col("price")).alias("price"),
        parse_decimal_text(F.col("quantity")).alias("quantity"),
        iso_from_ms(ms).alias("timestamp"),
        ms.alias("timestamp_ms"),
        F.col("agg_id").alias("trade_id"),
        F.col("buyer_maker").alias("is_buyer_maker"),
        F.col("received_ms"),
    )


def _values() -> tuple:
    symbol = F.col("symbol")
    pair = F.when(symbol.rlike(r"^[A-Z0-9]+\z"), symbol).otherwise(F.upper(strip_ws(F.coalesce(symbol, F.lit("")))))
    return pair, parse_decimal_text(F.col("price")), parse_decimal_text(F.col("quantity"))


def _reason(pair: Column, ms: Column, price: Column, qty: Column) -> Column:
    return (
        F.when(pair == "", F.lit(REASONS[0]))
        .when(ms.isNull(), F.lit(REASONS[1]))
        .when(~positive_finite(price), F.lit(REASONS[2]))
        .when(~positive_finite(qty), F.lit(REASONS[3]))
    )


def _checked(feed: DataFrame) -> DataFrame:
    """Parsed messages with the validation reason (null when valid).

    The reason is a second step over the parsed columns, so that each text is parsed once.
    """
    pair, price, qty = _values()
    parsed = feed.select(
        pair.alias("pair"),
        F.col("agg_id"),
        price.alias("price"),
        qty.alias("quantity"),
        F.col("trade_ms").alias("timestamp_ms"),
        F.col("buyer_maker").alias("is_buyer_maker"),
        F.col("received_ms"),
        F.col("source"),
    )
    return parsed.withColumn("reason", _reason(*[F.col(c) for c in ("pair", "timestamp_ms", "price", "quantity")]))


def quarantine(feed: DataFrame) -> DataFrame:
    """Invalid raw messages, unchanged, with the first rule they break."""
    pair, price, qty = _values()
    reason = _reason(pair, F.col("trade_ms"), price, qty)
    return feed.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def valid_trades(feed: DataFrame) -> DataFrame:
    """Parsed valid messages, before de-duplication (repeats kept)."""
    return where_computed(_checked(feed), F.col("reason").isNull()).drop("reason")


def dedup_trades(valid: DataFrame) -> DataFrame:
    """One message per exchange trade (pair, agg_id).

    Keeps the smallest received_ms, then the stream ('ws') copy (then, among
    otherwise equal copies, one that carries the buyer side); messages with a
    null agg_id are each their own trade. One aggregation, keyed by the trade
    (a message with a null agg_id gets a key of its own), so even a hot pair
    spreads over many tasks and the feed is scanned once. Few messages are copies, so
    they are dealt out first and sorted once, not also before.
    """
    keyed = valid.withColumn(
        "_lone", F.when(F.col("agg_id").isNull(), F.monotonically_increasing_id())
    ).repartition("pair", "agg_id", "_lone")
    rank = F.struct(
        F.col("received_ms"),
        (F.col("source") != "ws").alias("not_ws"),
        F.col("timestamp_ms"),
        F.col("price"),
        F.col("quantity"),
        F.col("is_buyer_maker").isNull().alias("no_side"),
        F.col("is_buyer_maker"),
    )
    payload = F.struct("price", "quantity", "timestamp_ms", "is_buyer_maker", "received_ms")
    return keyed.groupBy("pair", "agg_id", "_lone").agg(F.min_by(payload, rank).alias("t")).select(
        "pair", "agg_id", "t.price", "t.quantity", "t.timestamp_ms", "t.is_buyer_maker",
        "t.received_ms",
    )


def clean_trades(feed: DataFrame) -> DataFrame:
    """Valid, de-duplicated trades with their ISO timestamp (the ingest output)."""
    trades = dedup_trades(valid_trades(feed))
    return trades.select(
        "pair", "agg_id", "price", "quantity", "timestamp_ms",
        iso_from_ms(F.col("timestamp_ms")).alias("timestamp"),
        "is_buyer_maker", "received_ms",
    )


def trades_table(trades: DataFrame) -> DataFrame:
    """The trades table keyed (pair, timestamp_ms): the last written trade wins.

    Last written = largest received_ms, then largest agg_id (null smallest);
    ``n_collapsed`` counts the trades that shared the key.
    """
    slim = trades.select(
        "pair", "timestamp_ms", "price", "quantity", "is_buyer_maker", "received_ms",
        F.coalesce(F.col("agg_id"), F.lit(LONG_MIN)).alias("_agg"),
    )
    out = latest_by_key(
        slim, ["pair", "timestamp_ms"], ["received_ms", "_agg"], count_as="n_collapsed"
    )
    return out.select(
        "pair", "timestamp_ms", "price", "quantity", "is_buyer_maker", "n_collapsed"
    )


def trade_messages(trades: DataFrame) -> DataFrame:
    """Keyed JSON messages of the trades topic: key = pair."""
    value = F.to_json(
        F.struct(
            F.col("pair").alias("product_id"),
            F.col("price"),
            F.col("quantity"),
            F.col("timestamp"),
            F.col("timestamp_ms"),
        )
    )
    return trades.select(F.col("pair").alias("key"), value.alias("value"), "timestamp_ms")
