-- Newest RSI of ORBXUSDT.
SELECT pair, window_start_ms, round(rsi_14, 2) AS rsi
FROM (@technical_indicators@) WHERE pair = 'ORBXUSDT' AND candle_seconds = 60 AND rsi_14 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pair ORDER BY window_start_ms DESC) = 1
