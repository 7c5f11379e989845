"""Services from topic to topic: JSON messages in, candles or indicators out as JSON messages.

A topic is a frame with ``value``, the text of a message, and ``offset``, its place among
the messages of its key, as a broker numbers them. Messages are decoded with a declared
schema; those that can't be are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickflow.functions.scalars import finite_or_null, where_computed
from tickflow.operators.candles import ohlcv
from tickflow.operators.indicators import DEFAULT_CONFIG, IndicatorConfig, technical_indicators
from tickflow.operators.keys import latest_by_key
from tickflow.schemas import CANDLE_KEY

#: Fields of a trade message, and those that no trade can lack.
TRADE_MESSAGE = "product_id string, price double, quantity double, timestamp string, timestamp_ms bigint"
TRADE_NEEDS = ["product_id", "price", "quantity", "timestamp_ms"]
#: The same of a candle message.
CANDLE_MESSAGE = ("pair string, open double, high double, low double, close double, volume double, "
                  "window_start_ms bigint, window_end_ms bigint, candle_seconds int")


def decode(topic: DataFrame, schema: str, needs: list[str]) -> tuple[DataFrame, DataFrame]:
    """The messages' fields with ``offset``, and the messages set aside with the ``reason``.

    Set aside are texts that are no JSON object or have a field of another type
    (``unreadable``), and objects without one of the fields in ``needs`` (``incomplete``).
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    read = topic.withColumn("_m", F.from_json("value", f"{schema}, _corrupt string", options))
    # A null text, like one that holds "null", gives no object at all.
    unreadable = F.col("_m").isNull() | F.col("_m._corrupt").isNotNull() | ~F.trim("value").startswith("{")
    incomplete = F.exists(F.array(*[F.col(f"_m.{name}").isNull() for name in needs]), lambda missing: missing)
    reason = F.when(F.coalesce(unreadable, F.lit(True)), "unreadable").when(incomplete, "incomplete")
    read = read.withColumn("reason", reason)
    fine, aside = where_computed(read, F.col("reason").isNull()), where_computed(read, F.col("reason").isNotNull())
    return fine.select("_m.*", "offset").drop("_corrupt"), aside.select("value", "offset", "reason")


def messages(rows: DataFrame) -> DataFrame:
    """Rows as JSON messages keyed by pair: (key, window_start_ms, value).

    Every column is a field; null, NaN and infinite values are JSON null.
    """
    fields = [finite_or_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name) for f in rows.schema]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rows.select(F.col("pair").alias("key"), "window_start_ms", value.alias("value"))


def candles_of_trades(trades: DataFrame, candle_seconds: int = 60) -> DataFrame:
    """Candles of decoded trade messages; of trades at one time the one later in the topic is later."""
    ordered = trades.select(F.col("product_id").alias("pair"), "price", "quantity", "timestamp_ms", F.col("offset").alias("agg_id"), F.lit(0).alias("received_ms"))
    return ohlcv(ordered, candle_seconds)


def indicators_of_candles(candles: DataFrame, candle_seconds: int = 60, config: IndicatorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Indicator rows of decoded candle messages; a window's last message in the topic counts."""
    final = latest_by_key(candles.where(F.col("candle_seconds") == candle_seconds), CANDLE_KEY, ["offset"])
    return technical_indicators(final.drop("offset"), config)
