-- Final one-minute candles rolled up to 300, 900 and 3600 seconds.
WITH m AS (SELECT * FROM (@final_candles@) WHERE candle_seconds = 60),
s AS (SELECT * FROM (VALUES (300), (900), (3600)) v(cs))
SELECT pair,
    first(open ORDER BY window_start_ms) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY window_start_ms) AS close, sum(volume) AS volume,
    window_start_ms - window_start_ms % (cs * 1000) AS window_start_ms,
    window_start_ms - window_start_ms % (cs * 1000) + cs * 1000 AS window_end_ms,
    CAST(cs AS INTEGER) AS candle_seconds, count(*) AS n_minutes
FROM m, s
GROUP BY pair, cs, window_start_ms - window_start_ms % (cs * 1000)
