-- Errors of each two versions of a model on the predictions that both made.
WITH w AS (
    SELECT * FROM prediction_log
    WHERE model_version IS NOT NULL AND predicted_price IS NOT NULL AND CAST(predicted_price AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')
    QUALIFY row_number() OVER (PARTITION BY pair, ts_ms, model_name, model_version ORDER BY written_ms DESC) = 1),
c AS (SELECT pair, window_end_ms, close FROM (@ohlcv@)),
e AS (SELECT w.pair, ts_ms, model_name, model_version, abs(predicted_price - close) AS e
      FROM w ASOF JOIN c ON w.pair = c.pair AND w.predicted_ts_ms >= c.window_end_ms),
d AS (SELECT a.model_name, a.model_version AS version_a, b.model_version AS version_b, a.e AS ea, b.e AS eb
      FROM e a JOIN e b USING (pair, ts_ms, model_name) WHERE a.model_version < b.model_version)
SELECT model_name, version_a, version_b, count(*) AS n, avg(ea) AS mae_a, avg(eb) AS mae_b, avg(CASE WHEN eb < ea THEN 1.0 ELSE 0.0 END) AS b_closer,
       CASE WHEN count(*) > 1 AND stddev_samp(ea - eb) > 0 THEN avg(ea - eb) / (stddev_samp(ea - eb) / sqrt(count(*))) END AS t_stat
FROM d GROUP BY ALL
