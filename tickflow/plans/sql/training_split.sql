-- Cleaned training rows numbered per pair and split chronologically.
WITH c AS (SELECT * FROM (@feature_rows@)
           WHERE NOT (close IS NULL OR (CAST(close AS VARCHAR) IN ('nan', '-nan')) OR sma_7 IS NULL OR (CAST(sma_7 AS VARCHAR) IN ('nan', '-nan')) OR ema_7 IS NULL OR (CAST(ema_7 AS VARCHAR) IN ('nan', '-nan'))
                      OR rsi_14 IS NULL OR (CAST(rsi_14 AS VARCHAR) IN ('nan', '-nan')) OR macd IS NULL OR (CAST(macd AS VARCHAR) IN ('nan', '-nan')) OR hour IS NULL
                      OR day_of_week IS NULL OR sentiment IS NULL OR (CAST(sentiment AS VARCHAR) IN ('nan', '-nan')) OR sentiment_lag_1h IS NULL
                      OR (CAST(sentiment_lag_1h AS VARCHAR) IN ('nan', '-nan')) OR target IS NULL OR (CAST(target AS VARCHAR) IN ('nan', '-nan')))),
n AS (SELECT *, row_number() OVER (PARTITION BY pair ORDER BY window_start_ms) - 1 AS ri,
             count(*) OVER (PARTITION BY pair) AS n_rows FROM c)
SELECT *, CASE WHEN ri < floor(n_rows * 0.8) THEN 'train' ELSE 'test' END AS split FROM n
