-- Intervals around the newer predictions of each pair and model from the errors of the earlier ones.
WITH p AS (SELECT * FROM (@upsert_predictions@)
           WHERE CAST(predicted_price AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')),
c AS (@ohlcv@),
m AS (SELECT p.*, c.close AS realised, abs(p.predicted_price - c.close) AS error
      FROM p ASOF JOIN c ON c.pair = p.pair AND p.predicted_ts_ms >= c.window_end_ms),
h AS (SELECT *, ts_ms < median(ts_ms) OVER (PARTITION BY pair, model_name) AS earlier FROM m),
k AS (SELECT pair, model_name, count(*) AS n, list_sort(list(error)) AS errors FROM h WHERE earlier GROUP BY ALL),
r AS (SELECT h.*, coalesce(n, 0) AS n_calibration, errors[(9 * (n + 1) + 9) // 10] AS radius
      FROM h LEFT JOIN k ON k.pair = h.pair AND k.model_name = h.model_name WHERE NOT earlier)
SELECT pair, ts_ms, model_name, predicted_price, realised, n_calibration, radius,
       predicted_price - radius AS lower, predicted_price + radius AS upper, error <= radius AS covered
FROM r
