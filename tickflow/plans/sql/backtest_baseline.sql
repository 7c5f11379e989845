-- Naive model backtest on trade-built candles.
WITH c AS (SELECT pair, close, lead(close, 5) OVER (PARTITION BY pair ORDER BY window_start_ms) AS future FROM (@ohlcv@))
SELECT pair, count(*) AS n, 100 * sqrt(avg((close - future) ^ 2)) / avg(future) AS rmse_pct,
       avg(CASE WHEN future > close THEN 1.0 ELSE 0.0 END) AS up_share
FROM c WHERE future IS NOT NULL GROUP BY pair
