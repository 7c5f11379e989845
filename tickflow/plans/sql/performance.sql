-- Regression performance per model and period.
WITH m AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY ts_ms) - 1 AS ri,
                  count(*) OVER (PARTITION BY model_name) AS n_all FROM (@matched_predictions@)),
t AS (SELECT *, CASE WHEN ri < n_all // 2 THEN 'reference' ELSE 'current' END AS period FROM m),
g AS (SELECT model_name, period, count(*) AS n, avg(abs(pred - realised)) AS mae,
             sqrt(avg((pred - realised) ^ 2)) AS rmse,
             100 * avg(abs(pred - realised) / abs(realised)) AS mape,
             CASE WHEN count(*) * var_pop(realised) <> 0
                  THEN 1 - sum((pred - realised) ^ 2) / (count(*) * var_pop(realised)) END AS r2
      FROM t GROUP BY model_name, period)
SELECT g.*, CASE WHEN g.period = 'current' AND r.mae <> 0 THEN (g.mae - r.mae) / r.mae > 0.2 END AS degraded
FROM g LEFT JOIN g r ON r.model_name = g.model_name AND r.period = 'reference'
