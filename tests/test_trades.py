"""Trade normalisation, validation, de-duplication and candles on hand-built rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tickflow.operators import candles as C
from tickflow.operators import trades as T
from tickflow.schemas import TRADE_FEED

BASE = 1_732_636_800_000


def _feed(spark, rows):
    cols = [f.name for f in TRADE_FEED.fields]
    full = [{c: r.get(c) for c in cols} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], TRADE_FEED)


def test_normalize_converts_fields_like_the_trade_service(spark):
    rows = [
        {"agg_id": 123456789, "symbol": "BTCUSDT", "price": "97500.50", "quantity": "0.123",
         "trade_ms": BASE, "buyer_maker": True, "source": "rest", "received_ms": 1},
        {"agg_id": None, "symbol": None, "price": None, "quantity": None, "trade_ms": None,
         "source": "ws", "received_ms": 2},
        {"agg_id": 1, "symbol": " btcusdt", "price": "", "quantity": "abc", "trade_ms": BASE + 5,
         "source": "ws", "received_ms": 3},
        {"agg_id": 2, "symbol": "X", "price": " 1.5e2 ", "quantity": "0.00000001", "trade_ms": BASE + 1000,
         "source": "ws", "received_ms": 4},
        {"agg_id": 3, "symbol": "X", "price": "1,5", "quantity": "NaN", "trade_ms": BASE + 1,
         "source": "ws", "received_ms": 5},
        {"agg_id": 4, "symbol": "X", "price": "99999999999999.99", "quantity": "-2", "trade_ms": BASE + 999,
         "source": "ws", "received_ms": 6},
    ]
    got = {r.received_ms: r for r in T.normalize_trades(_feed(spark, rows)).collect()}
    assert (got[1].product_id, got[1].price, got[1].quantity) == ("BTCUSDT", 97500.5, 0.123)
    assert got[1].timestamp == "2024-11-26T16:00:00Z" and got[1].trade_id == 123456789
    assert (got[2].product_id, got[2].price, got[2].quantity, got[2].timestamp_ms) == ("", 0.0, 0.0, 0)
    assert got[2].timestamp == "1970-01-01T00:00:00Z"
    assert got[3].product_id == " btcusdt" and got[3].price == 0.0 and got[3].quantity is None
    assert got[3].timestamp == "2024-11-26T16:00:00.005000Z"
    assert got[4].price == 150.0 and got[4].quantity == 1e-8
    assert got[5].price is None and got[5].quantity is None
    assert got[6].price == 99999999999999.99 and got[6].quantity == -2.0
    assert got[6].timestamp == "2024-11-26T16:00:00.999000Z"


def test_ingest_validates_and_keeps_one_message_per_trade(spark):
    rows = [
        # the same trade three times: a late stream replay and a polled copy
        {"agg_id": 10, "symbol": "ABCUSDT", "price": "5", "quantity": "1", "trade_ms": BASE,
         "buyer_maker": False, "source": "rest", "received_ms": 100},
        {"agg_id": 10, "symbol": "ABCUSDT", "price": "5", "quantity": "1", "trade_ms": BASE,
         "buyer_maker": False, "source": "ws", "received_ms": 100},
        {"agg_id": 10, "symbol": "abcusdt ", "price": "5", "quantity": "1", "trade_ms": BASE,
         "buyer_maker": False, "source": "ws", "received_ms": 300},
        # null agg_id: each message is its own trade, even a replay
        {"agg_id": None, "symbol": "ABCUSDT", "price": "6", "quantity": "2", "trade_ms": BASE + 10,
         "source": "ws", "received_ms": 101},
        {"agg_id": None, "symbol": "ABCUSDT", "price": "6", "quantity": "2", "trade_ms": BASE + 10,
         "source": "ws", "received_ms": 101},
        # invalid ones, one reason each
        {"agg_id": 11, "symbol": "  ", "price": "5", "quantity": "1", "trade_ms": BASE, "source": "ws", "received_ms": 1},
        {"agg_id": 12, "symbol": "ABCUSDT", "price": "5", "quantity": "1", "trade_ms": None, "source": "ws", "received_ms": 2},
        {"agg_id": 13, "symbol": "ABCUSDT", "price": "0", "quantity": "1", "trade_ms": BASE, "source": "ws", "received_ms": 3},
        {"agg_id": 14, "symbol": "ABCUSDT", "price": "5", "quantity": "", "trade_ms": BASE, "source": "ws", "received_ms": 4},
        {"agg_id": 15, "symbol": "ABCUSDT", "price": "NaN", "quantity": "1", "trade_ms": BASE, "source": "ws", "received_ms": 5},
    ]
    feed = _feed(spark, rows)
    clean = T.clean_trades(feed).collect()
    assert len(clean) == 3
    kept = [r for r in clean if r.agg_id == 10][0]
    assert kept.received_ms == 100 and kept.pair == "ABCUSDT"
    reasons = {r.agg_id: r.reason for r in T.quarantine(feed).collect()}
    assert reasons == {11: "empty_pair", 12: "missing_time", 13: "bad_price", 14: "bad_quantity", 15: "bad_price"}
    table = T.trades_table(T.clean_trades(feed)).collect()
    counts = {r.timestamp_ms: r.n_collapsed for r in table}
    assert counts == {BASE: 1, BASE + 10: 2}


def test_candle_from_four_trades(spark):
    prices = [50000.0, 50100.0, 49900.0, 50050.0]
    qty = [0.1, 0.2, 0.15, 0.05]
    rows = [("BTCUSDT", i, p, q, BASE + i * 1000, "", True, 10 + i) for i, (p, q) in enumerate(zip(prices, qty))]
    # a late trade of the same window arrives last but counts by its time
    rows.append(("BTCUSDT", 9, 49000.0, 0.0, BASE + 30_000, "", True, 999))
    df = spark.createDataFrame(rows, "pair string, agg_id bigint, price double, quantity double, "
                                     "timestamp_ms bigint, timestamp string, is_buyer_maker boolean, received_ms bigint")
    (c,) = C.ohlcv(df).collect()
    assert (c.open, c.high, c.low, c.close) == (50000.0, 50100.0, 49000.0, 49000.0)
    assert c.volume == pytest.approx(0.5)
    assert c.window_start_ms == BASE and c.window_end_ms == BASE + 60_000 and c.candle_seconds == 60
    multi = {r.candle_seconds: r for r in C.ohlcv_multi(df).collect()}
    assert set(multi) == {60, 300, 900, 3600}
    assert multi[3600].window_start_ms == BASE - BASE % 3_600_000


def test_trade_messages_carry_exactly_five_fields(spark):
    rows = [{"agg_id": 1, "symbol": "ABCUSDT", "price": "1.25", "quantity": "2", "trade_ms": BASE + 7,
             "buyer_maker": True, "source": "ws", "received_ms": 1}]
    (m,) = T.trade_messages(T.clean_trades(_feed(spark, rows))).collect()
    assert m.key == "ABCUSDT"
    assert list(json.loads(m.value)) == ["product_id", "price", "quantity", "timestamp", "timestamp_ms"]
    assert json.loads(m.value)["timestamp"] == "2024-11-26T16:00:00.007000Z"


def test_prediction_table_and_csv_writers(spark, tmp_path):
    from tickflow.operators import predictions as P
    from tickflow.sources.sinks import write_csv
    from tickflow.sources.stored import keep

    log = spark.createDataFrame(
        [("AUSDT", 1, "AUSDT_60_300", 1.0, "1", 361_000, 5), ("AUSDT", 1, "AUSDT_60_300", 2.0, "4", 361_000, 9),
         ("BUSDT", 2, "BUSDT_60_300", float("nan"), None, 362_000, 1)],
        "pair string, ts_ms bigint, model_name string, predicted_price double, model_version string, "
        "predicted_ts_ms bigint, written_ms bigint")
    table = P.upsert_predictions(log)
    back = keep(table, "predictions", str(tmp_path))
    assert sorted(r.pair for r in back.collect()) == ["AUSDT", "BUSDT"]
    assert [r.predicted_price for r in back.filter("pair = 'AUSDT'").collect()] == [2.0]
    write_csv(table, str(tmp_path / "csv"))
    text = "".join(p.read_text() for p in (tmp_path / "csv").glob("*.csv"))
    assert text.splitlines()[0] == "pair,ts_ms,model_name,predicted_price,model_version,predicted_ts_ms"


def test_fold_trades_applies_the_rule_in_trade_order(spark):
    rows = [("A", None, 5.0, 1.0, 10, False, 3), ("A", 2, 7.0, 2.0, 10, True, 1), ("A", 1, 4.0, 1.0, 9, None, 9)]
    trades = spark.createDataFrame(rows, "pair string, agg_id long, price double, quantity double, timestamp_ms long, "
                                         "is_buyer_maker boolean, received_ms long")
    digits = C.fold_trades(trades, F.lit(0.0), lambda value, trade: value * 10 + trade["price"]).collect()
    assert [(r.pair, r.window_start_ms, r.value) for r in digits] == [("A", 0, 457.0)]


def test_trades_are_not_parsed_again_to_filter_them(spark):
    plan = T.valid_trades(_feed(spark, [{}]).repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan and not [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line]
