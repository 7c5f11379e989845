-- Indicator rows with time, social features and target, before cleaning.
WITH indicators AS (@indicators_of_all_candles@)
SELECT pair, window_start_ms, close, sma_7, ema_7, rsi_14, macd,
    CAST(hour(epoch_ms(window_start_ms)) AS INTEGER) AS hour,
    CAST(isodow(epoch_ms(window_start_ms)) - 1 AS INTEGER) AS day_of_week,
    sentiment, lag(sentiment, 1) OVER w AS sentiment_lag_1h,
    lead(close, 5) OVER w AS target
FROM (@social_of_indicators@)
WINDOW w AS (PARTITION BY pair ORDER BY window_start_ms)
