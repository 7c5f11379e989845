-- Volume-weighted average price per one-minute candle.
WITH t AS (@clean_trades@)
SELECT pair, timestamp_ms - timestamp_ms % 60000 AS window_start_ms, CAST(60 AS INTEGER) AS candle_seconds,
       sum(price * quantity) / sum(quantity) AS vwap, sum(quantity) AS volume, count(*) AS n_trades
FROM t GROUP BY pair, timestamp_ms - timestamp_ms % 60000
