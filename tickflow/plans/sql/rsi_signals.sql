-- RSI labels.
SELECT pair, window_start_ms, close, rsi_14,
       CASE WHEN rsi_14 > 70 THEN 'OVERBOUGHT' WHEN rsi_14 < 30 THEN 'OVERSOLD' ELSE 'NEUTRAL' END AS rsi_signal
FROM (@technical_indicators@) WHERE candle_seconds = 60 AND rsi_14 IS NOT NULL
