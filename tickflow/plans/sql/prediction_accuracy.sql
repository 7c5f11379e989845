-- RMSE percent and direction accuracy per model.
SELECT model_name, count(*) AS n,
       100 * sqrt(avg((pred - realised) ^ 2)) / avg(realised) AS rmse_pct,
       avg(CASE WHEN sign(pred - base) = sign(realised - base) THEN 1.0 ELSE 0.0 END) AS direction_accuracy
FROM (@matched_predictions@) GROUP BY model_name
