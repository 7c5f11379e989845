-- Non-null share per indicator column.
WITH i AS (@technical_indicators@),
l AS (UNPIVOT (SELECT count(sma_7) AS sma_7, count(sma_14) AS sma_14, count(sma_21) AS sma_21, count(sma_50) AS sma_50,
        count(ema_7) AS ema_7, count(ema_14) AS ema_14, count(ema_21) AS ema_21, count(ema_50) AS ema_50,
        count(rsi_7) AS rsi_7, count(rsi_14) AS rsi_14, count(rsi_21) AS rsi_21, count(macd) AS macd,
        count(macd_signal) AS macd_signal, count(macd_hist) AS macd_hist, count(bb_upper) AS bb_upper,
        count(bb_middle) AS bb_middle, count(bb_lower) AS bb_lower, count(stoch_k) AS stoch_k,
        count(stoch_d) AS stoch_d, count(atr_14) AS atr_14, count(obv) AS obv FROM i)
      ON COLUMNS(*) INTO NAME feature VALUE non_null)
SELECT feature, (SELECT count(*) FROM i) AS total, non_null, 100.0 * non_null / (SELECT count(*) FROM i) AS pct FROM l
