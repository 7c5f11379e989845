-- Dashboard market-signal table.
SELECT pair, window_start_ms, round(close, 2) AS price, round(rsi_14, 1) AS rsi,
       CASE WHEN rsi_14 > 70 THEN 'OVERBOUGHT' WHEN rsi_14 < 30 THEN 'OVERSOLD' ELSE 'NEUTRAL' END AS rsi_signal,
       CASE WHEN macd > macd_signal THEN 'BULLISH' WHEN macd < macd_signal THEN 'BEARISH' ELSE 'NEUTRAL' END AS macd_signal,
       CASE WHEN sma_7 > sma_21 THEN 'UPTREND' WHEN sma_7 < sma_21 THEN 'DOWNTREND' ELSE 'SIDEWAYS' END AS trend
FROM (@technical_indicators@) WHERE candle_seconds = 60 AND sma_7 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pair ORDER BY window_start_ms DESC) = 1
