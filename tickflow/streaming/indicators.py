"""Streaming indicator job: keeps the indicator table equal to the batch one.

Each micro-batch brings the stored candles up to date: of a window's messages, the last
emitted one stays. The indicators of a candle depend on it and on the ``max_candles - 1``
candles before it, so only rows that near a message are computed again, with the batch
job's kernel, whether the message is new, late or a revision. Only days that hold such
rows are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.indicators import IndicatorConfig
from tickflow.operators.keys import latest_by_key
from tickflow.operators.refresh import refresh_indicators
from tickflow.schemas import CANDLE_COLUMNS, CANDLE_KEY
from tickflow.session import materialize
from tickflow.sources.stored import StoredTable, day_of


def indicator_writer(
    candles: StoredTable, indicators: StoredTable, config: IndicatorConfig, candle_seconds: int = 60
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that takes candle messages into ``candles`` and changed rows into ``indicators``.

    A retried batch finds the same windows again, so nothing is lost or repeated.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        live = (F.col("topic") == "candles").alias("live")
        messages = batch.where(F.col("candle_seconds") == candle_seconds).select(*CANDLE_COLUMNS, "emitted_ms", live)
        last = materialize(latest_by_key(messages, CANDLE_KEY, ["emitted_ms", "live"]).withColumn("day", day_of(F.col("window_start_ms"))))
        if last.isEmpty():
            return
        stored = candles.read(last).join(last, CANDLE_KEY, "left_semi")
        candles.upsert(latest_by_key(stored.unionByName(last), CANDLE_KEY, ["emitted_ms", "live"]))
        refresh_indicators(candles, indicators, last, config)

    return write
