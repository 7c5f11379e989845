-- Newest indicator row per pair.
SELECT pair, window_start_ms, close, volume, sma_7, sma_50, ema_7, rsi_14, macd, macd_signal, macd_hist,
       bb_upper, bb_lower, stoch_k, atr_14, obv
FROM (@technical_indicators@) WHERE candle_seconds = 60
QUALIFY row_number() OVER (PARTITION BY pair ORDER BY window_start_ms DESC) = 1
