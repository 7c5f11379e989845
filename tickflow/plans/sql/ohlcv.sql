-- One-minute candles from clean trades.
WITH t AS (@clean_trades@)
SELECT pair,
    first(price ORDER BY timestamp_ms, agg_id NULLS FIRST, received_ms, price) AS open,
    max(price) AS high, min(price) AS low,
    last(price ORDER BY timestamp_ms, agg_id NULLS FIRST, received_ms, price) AS close,
    sum(quantity) AS volume,
    timestamp_ms - timestamp_ms % 60000 AS window_start_ms,
    timestamp_ms - timestamp_ms % 60000 + 60000 AS window_end_ms,
    CAST(60 AS INTEGER) AS candle_seconds
FROM t
GROUP BY pair, timestamp_ms - timestamp_ms % 60000
