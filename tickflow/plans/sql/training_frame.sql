-- Training frame.
SELECT pair, window_start_ms, close, sma_7, ema_7, rsi_14, macd, hour, day_of_week, sentiment,
       sentiment_lag_1h, target, split
FROM (@training_split@)
