-- Candlestick series of ORBXUSDT.
SELECT to_timestamp(window_start_ms // 1000)::TIMESTAMP AS time, open, high, low, close, volume
FROM (@technical_indicators@) WHERE pair = 'ORBXUSDT' AND candle_seconds = 60
ORDER BY time
