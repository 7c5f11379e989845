-- Incomplete training rows per pair.
WITH f AS (@feature_rows@),
g AS (SELECT pair, count(*) AS total_rows,
        count(*) FILTER (WHERE close IS NULL OR (CAST(close AS VARCHAR) IN ('nan', '-nan')) OR sma_7 IS NULL OR (CAST(sma_7 AS VARCHAR) IN ('nan', '-nan')) OR ema_7 IS NULL
            OR (CAST(ema_7 AS VARCHAR) IN ('nan', '-nan')) OR rsi_14 IS NULL OR (CAST(rsi_14 AS VARCHAR) IN ('nan', '-nan')) OR macd IS NULL OR (CAST(macd AS VARCHAR) IN ('nan', '-nan')) OR hour IS NULL
            OR day_of_week IS NULL OR sentiment IS NULL OR (CAST(sentiment AS VARCHAR) IN ('nan', '-nan')) OR sentiment_lag_1h IS NULL
            OR (CAST(sentiment_lag_1h AS VARCHAR) IN ('nan', '-nan')) OR target IS NULL OR (CAST(target AS VARCHAR) IN ('nan', '-nan'))) AS incomplete_rows
      FROM f GROUP BY pair)
SELECT pair, total_rows, incomplete_rows, incomplete_rows / total_rows AS missing_ratio,
       total_rows - incomplete_rows AS kept_rows FROM g
