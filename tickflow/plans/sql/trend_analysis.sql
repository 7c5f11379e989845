-- Trend labels and strength.
SELECT pair, window_start_ms, close, sma_7, sma_21, ema_7, ema_21,
       CASE WHEN sma_7 > sma_21 AND ema_7 > ema_21 THEN 'UPTREND'
            WHEN sma_7 < sma_21 AND ema_7 < ema_21 THEN 'DOWNTREND' ELSE 'SIDEWAYS' END AS trend,
       (sma_7 - sma_21) / nullif(sma_21, 0) * 100 AS trend_strength_pct
FROM (@technical_indicators@) WHERE candle_seconds = 60 AND sma_7 IS NOT NULL AND sma_21 IS NOT NULL
