-- Close five rows later per pair.
SELECT pair, window_start_ms, close, lead(close, 5) OVER (PARTITION BY pair ORDER BY window_start_ms) AS target
FROM (@final_candles@) WHERE candle_seconds = 60
