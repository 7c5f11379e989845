-- Newest MACD histogram per pair.
SELECT pair, window_start_ms, round(macd_hist, 4) AS macd_hist
FROM (@technical_indicators@) WHERE candle_seconds = 60 AND macd_hist IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pair ORDER BY window_start_ms DESC) = 1
