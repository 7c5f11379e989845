-- Trades of the MACD trend after costs of 0.1 % each way, beside buying once and holding.
WITH s AS (SELECT pair, window_start_ms AS t, close, macd_trend = 'BULLISH' AS up FROM (@macd_signals@)
           WHERE close > 0 AND CAST(close AS VARCHAR) NOT IN ('nan', '-nan', 'inf')),
n AS (SELECT *, coalesce(lag(up) OVER (PARTITION BY pair ORDER BY t), false) AS held,
             t = max(t) OVER (PARTITION BY pair) AS at_end FROM s),
trades AS (SELECT e.pair, e.t, arg_min(x.close, x.t) * 0.999 / (e.close * 1.001) - 1 AS r
           FROM n e JOIN n x ON x.pair = e.pair AND x.t > e.t AND (NOT x.up OR x.at_end)
           WHERE e.up AND NOT e.held AND NOT e.at_end GROUP BY e.pair, e.t, e.close),
v AS (SELECT *, exp(sum(ln(1 + r)) OVER (PARTITION BY pair ORDER BY t)) AS worth FROM trades),
d AS (SELECT *, 1 - worth / greatest(1, max(worth) OVER (PARTITION BY pair ORDER BY t)) AS fall FROM v),
g AS (SELECT pair, count(*) AS n, product(1 + r) - 1 AS total, avg(CASE WHEN r > 0 THEN 1.0 ELSE 0 END) AS wins,
             CASE WHEN count(*) > 1 AND stddev_samp(r) > 0 THEN avg(r) / stddev_samp(r) END AS sharpe, max(fall) AS fall
      FROM d GROUP BY pair),
h AS (SELECT pair, arg_max(close, t) * 0.999 / (arg_min(close, t) * 1.001) - 1 AS hold FROM s GROUP BY pair)
SELECT h.pair, coalesce(n, 0) AS n_trades, coalesce(total, 0) AS total_return, hold AS hold_return,
       wins AS win_rate, sharpe, coalesce(fall, 0) AS max_drawdown
FROM h LEFT JOIN g ON g.pair = h.pair
