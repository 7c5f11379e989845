-- Reasons for training each pair's model again.
WITH m AS (SELECT * FROM (@matched_predictions@) WHERE model_name = pair || '_60_300'),
c AS (SELECT * FROM m QUALIFY ts_ms >= median(ts_ms) OVER (PARTITION BY pair)),
e AS (SELECT pair, count(*) AS n, avg(abs(pred - realised)) AS mae, avg(abs(base - realised)) AS baseline_mae
      FROM c GROUP BY pair),
r AS (SELECT d.pair, coalesce(n, 0) AS n, mae, baseline_mae,
             CASE WHEN baseline_mae <> 0 THEN (mae - baseline_mae) / baseline_mae > 0.2 END AS degraded,
             d.statistic AS drift_share, d.statistic > 0.1 AS data_drifted, t.drifted AS target_drifted
      FROM (@data_drift@) d LEFT JOIN (@target_drift@) t ON t.pair = d.pair LEFT JOIN e ON e.pair = d.pair
      WHERE d.feature = '*')
SELECT *, coalesce(degraded, false) OR coalesce(data_drifted, false) OR coalesce(target_drifted, false) AS retrain FROM r
