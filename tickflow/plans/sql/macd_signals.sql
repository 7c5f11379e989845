-- MACD trend labels requiring the histogram's sign.
SELECT pair, window_start_ms, close, macd, macd_signal, macd_hist,
       CASE WHEN macd > macd_signal AND macd_hist > 0 THEN 'BULLISH'
            WHEN macd < macd_signal AND macd_hist < 0 THEN 'BEARISH' ELSE 'NEUTRAL' END AS macd_trend
FROM (@technical_indicators@) WHERE candle_seconds = 60 AND macd IS NOT NULL
