-- Health checks with statuses.
WITH i AS (@technical_indicators@),
g AS (SELECT
    count(*) FILTER (WHERE window_start_ms > (SELECT max(window_end_ms) FROM i) - 3600000) AS records_per_hour,
    count(DISTINCT pair) AS active_pairs,
    100.0 * count(*) FILTER (WHERE sma_7 IS NOT NULL AND sma_14 IS NOT NULL AND sma_21 IS NOT NULL AND sma_50 IS NOT NULL
        AND ema_7 IS NOT NULL AND ema_14 IS NOT NULL AND ema_21 IS NOT NULL AND ema_50 IS NOT NULL AND rsi_7 IS NOT NULL
        AND rsi_14 IS NOT NULL AND rsi_21 IS NOT NULL AND macd IS NOT NULL AND macd_signal IS NOT NULL
        AND macd_hist IS NOT NULL AND bb_upper IS NOT NULL AND bb_middle IS NOT NULL AND bb_lower IS NOT NULL
        AND stoch_k IS NOT NULL AND stoch_d IS NOT NULL AND atr_14 IS NOT NULL AND obv IS NOT NULL) / count(*) AS completeness,
    ((SELECT max(window_end_ms) FROM i) - max(window_end_ms)) / 60000.0 AS latency_min
  FROM i)
SELECT 'records_per_hour' AS check, CAST(records_per_hour AS DOUBLE) AS value,
       CASE WHEN records_per_hour > 60 THEN 'ok' ELSE 'alert' END AS status FROM g UNION ALL
SELECT 'active_pairs', active_pairs, CASE WHEN active_pairs >= 1 THEN 'ok' ELSE 'alert' END FROM g UNION ALL
SELECT 'completeness', completeness, CASE WHEN completeness > 95 THEN 'ok' ELSE 'alert' END FROM g UNION ALL
SELECT 'latency_min', latency_min, CASE WHEN latency_min < 5 THEN 'ok' ELSE 'alert' END FROM g
