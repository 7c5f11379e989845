-- Mean and population spread of predictions per (pair, predicted time).
SELECT pair, predicted_ts_ms, count(*) AS n_members, avg(predicted_price) AS mean,
       coalesce(stddev_pop(predicted_price), 0) AS std,
       avg(predicted_price) - 1.96 * coalesce(stddev_pop(predicted_price), 0) AS lower,
       avg(predicted_price) + 1.96 * coalesce(stddev_pop(predicted_price), 0) AS upper
FROM (@upsert_predictions@) WHERE (CAST(predicted_price AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf'))
GROUP BY pair, predicted_ts_ms
