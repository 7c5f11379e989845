-- Candles at 60, 300, 900 and 3600 seconds from clean trades.
WITH t AS (@clean_trades@),
s AS (SELECT * FROM (VALUES (60), (300), (900), (3600)) v(cs))
SELECT pair,
    first(price ORDER BY timestamp_ms, agg_id NULLS FIRST, received_ms, price) AS open,
    max(price) AS high, min(price) AS low,
    last(price ORDER BY timestamp_ms, agg_id NULLS FIRST, received_ms, price) AS close,
    sum(quantity) AS volume,
    timestamp_ms - timestamp_ms % (cs * 1000) AS window_start_ms,
    timestamp_ms - timestamp_ms % (cs * 1000) + cs * 1000 AS window_end_ms,
    CAST(cs AS INTEGER) AS candle_seconds
FROM t, s
GROUP BY pair, cs, timestamp_ms - timestamp_ms % (cs * 1000)
