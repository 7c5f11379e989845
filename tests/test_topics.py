"""Topic services on hand-written messages, broken ones and equal times included. All messages are made up for the test."""

from __future__ import annotations

import json

from tickflow.operators.indicators import INDICATOR_COLUMNS
from tickflow.plans import topics
from tickflow.schemas import CANDLE_COLUMNS


def topic(spark, values):
    return spark.createDataFrame([(v if v is None or isinstance(v, str) else json.dumps(v), i) for i, v in enumerate(values)], "value string, offset long")


def test_candle_service_keeps_topic_order_and_sets_broken_messages_aside(spark, tmp_path):
    trade = lambda pair, ms, price: {"product_id": pair, "price": price, "quantity": 2, "timestamp": "x", "timestamp_ms": ms}
    broken = ["", "not json", None, "null", "[1]", '{"product_id": "A", "price": ', {"product_id": "A", "price": "high", "quantity": 1, "timestamp_ms": 5}]
    lacking = [{"product_id": "A", "price": 1.0, "quantity": 1}, {}]
    good = [trade("A", 70_000, 5), trade("A", 10, 3.5), trade("A", 10, 9), trade("A", 10, 4), trade("B", 10, 1e-8)]
    made = topics.candle_topic_job(topic(spark, [*broken, *good, *lacking]), str(tmp_path))
    found = {(r.key, r.window_start_ms): json.loads(r.value) for r in made.collect()}
    assert set(found) == {("A", 0), ("A", 60_000), ("B", 0)} and list(found["A", 0]) == [
        "pair", "open", "high", "low", "close", "volume", "window_start_ms", "window_end_ms", "candle_seconds"]
    assert [found["A", 0][c] for c in ("open", "high", "low", "close", "volume")] == [3.5, 9, 3.5, 4, 6]
    aside = spark.read.parquet(f"{tmp_path}/unreadable").groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in aside} == {"unreadable": len(broken), "incomplete": len(lacking)}
    published = spark.read.json(f"{tmp_path}/messages")
    assert sorted(published.columns) == ["key", "value"] and published.count() == 3


def test_indicator_service_takes_the_last_message_of_a_window(spark, tmp_path):
    def candle(i, close, size=60):
        return {"pair": "A", "open": 1, "high": 2, "low": None, "close": close, "volume": 1, "window_start_ms": i * 60_000,
                "window_end_ms": i * 60_000 + 60_000, "candle_seconds": size}

    values = [candle(i, 100) for i in range(8)] + [candle(i, 10 + i) for i in range(8)] + [candle(3, 1, 300), "{"]
    made = topics.indicator_topic_job(topic(spark, values), str(tmp_path))
    found = {r.window_start_ms // 60_000: json.loads(r.value) for r in made.collect()}
    assert sorted(found) == list(range(8)) and list(found[7]) == [*CANDLE_COLUMNS, *INDICATOR_COLUMNS]
    assert found[7]["sma_7"] == 14 and found[0]["sma_7"] is None and found[7]["low"] is None


def test_messages_are_not_decoded_again_to_filter_them(spark):
    from tickflow.operators import topics as O

    for part in O.decode(topic(spark, [""]).repartition(2), O.TRADE_MESSAGE, O.TRADE_NEEDS):
        plan = part._jdf.queryExecution().optimizedPlan().toString()
        assert "from_json" in plan and not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
