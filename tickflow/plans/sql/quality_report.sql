-- Long data-quality report of the indicator table.
WITH i AS (@technical_indicators@), f AS (@outlier_flags@),
n AS (SELECT count(*) AS total_rows,
        count(*) FILTER (WHERE NOT (
            pair IS NULL OR open IS NULL OR (CAST(open AS VARCHAR) IN ('nan', '-nan')) OR high IS NULL OR (CAST(high AS VARCHAR) IN ('nan', '-nan')) OR low IS NULL OR (CAST(low AS VARCHAR) IN ('nan', '-nan'))
            OR close IS NULL OR (CAST(close AS VARCHAR) IN ('nan', '-nan')) OR volume IS NULL OR (CAST(volume AS VARCHAR) IN ('nan', '-nan')) OR window_start_ms IS NULL
            OR window_end_ms IS NULL OR candle_seconds IS NULL OR sma_7 IS NULL OR sma_14 IS NULL OR sma_21 IS NULL
            OR sma_50 IS NULL OR ema_7 IS NULL OR ema_14 IS NULL OR ema_21 IS NULL OR ema_50 IS NULL OR rsi_7 IS NULL
            OR rsi_14 IS NULL OR rsi_21 IS NULL OR macd IS NULL OR macd_signal IS NULL OR macd_hist IS NULL
            OR bb_upper IS NULL OR bb_middle IS NULL OR bb_lower IS NULL OR stoch_k IS NULL OR stoch_d IS NULL
            OR atr_14 IS NULL OR obv IS NULL)) AS complete_rows FROM i),
nulls AS (UNPIVOT (SELECT
        count(*) FILTER (WHERE pair IS NULL) AS pair,
        count(*) FILTER (WHERE open IS NULL OR (CAST(open AS VARCHAR) IN ('nan', '-nan'))) AS open,
        count(*) FILTER (WHERE high IS NULL OR (CAST(high AS VARCHAR) IN ('nan', '-nan'))) AS high,
        count(*) FILTER (WHERE low IS NULL OR (CAST(low AS VARCHAR) IN ('nan', '-nan'))) AS low,
        count(*) FILTER (WHERE close IS NULL OR (CAST(close AS VARCHAR) IN ('nan', '-nan'))) AS close,
        count(*) FILTER (WHERE volume IS NULL OR (CAST(volume AS VARCHAR) IN ('nan', '-nan'))) AS volume,
        count(*) FILTER (WHERE window_start_ms IS NULL) AS window_start_ms,
        count(*) FILTER (WHERE window_end_ms IS NULL) AS window_end_ms,
        count(*) FILTER (WHERE candle_seconds IS NULL) AS candle_seconds,
        count(*) FILTER (WHERE sma_7 IS NULL) AS sma_7, count(*) FILTER (WHERE sma_14 IS NULL) AS sma_14,
        count(*) FILTER (WHERE sma_21 IS NULL) AS sma_21, count(*) FILTER (WHERE sma_50 IS NULL) AS sma_50,
        count(*) FILTER (WHERE ema_7 IS NULL) AS ema_7, count(*) FILTER (WHERE ema_14 IS NULL) AS ema_14,
        count(*) FILTER (WHERE ema_21 IS NULL) AS ema_21, count(*) FILTER (WHERE ema_50 IS NULL) AS ema_50,
        count(*) FILTER (WHERE rsi_7 IS NULL) AS rsi_7, count(*) FILTER (WHERE rsi_14 IS NULL) AS rsi_14,
        count(*) FILTER (WHERE rsi_21 IS NULL) AS rsi_21, count(*) FILTER (WHERE macd IS NULL) AS macd,
        count(*) FILTER (WHERE macd_signal IS NULL) AS macd_signal, count(*) FILTER (WHERE macd_hist IS NULL) AS macd_hist,
        count(*) FILTER (WHERE bb_upper IS NULL) AS bb_upper, count(*) FILTER (WHERE bb_middle IS NULL) AS bb_middle,
        count(*) FILTER (WHERE bb_lower IS NULL) AS bb_lower, count(*) FILTER (WHERE stoch_k IS NULL) AS stoch_k,
        count(*) FILTER (WHERE stoch_d IS NULL) AS stoch_d, count(*) FILTER (WHERE atr_14 IS NULL) AS atr_14,
        count(*) FILTER (WHERE obv IS NULL) AS obv
      FROM i) ON COLUMNS(*) INTO NAME "column" VALUE value),
outl AS (UNPIVOT (SELECT count(*) FILTER (WHERE open_outlier) AS open, count(*) FILTER (WHERE high_outlier) AS high,
        count(*) FILTER (WHERE low_outlier) AS low, count(*) FILTER (WHERE close_outlier) AS close,
        count(*) FILTER (WHERE volume_outlier) AS volume, count(*) FILTER (WHERE rsi_14_outlier) AS rsi_14 FROM f)
      ON COLUMNS(*) INTO NAME "column" VALUE value)
SELECT '*' AS "column", 'total_rows' AS metric, total_rows AS value FROM n UNION ALL
SELECT '*', 'complete_rows', complete_rows FROM n UNION ALL
SELECT "column", 'nulls', value FROM nulls WHERE value <> 0 UNION ALL
SELECT "column", 'outliers', value FROM outl WHERE value <> 0
