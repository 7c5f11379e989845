-- Price versus moving averages of ORBXUSDT.
SELECT to_timestamp(window_start_ms // 1000)::TIMESTAMP AS time, close, sma_7, sma_21, ema_7
FROM (@technical_indicators@) WHERE pair = 'ORBXUSDT' AND candle_seconds = 60
ORDER BY time
