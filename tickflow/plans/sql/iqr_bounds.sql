-- Exact IQR bounds per outlier column of the indicator table.
WITH i AS (@technical_indicators@),
l AS (UNPIVOT (SELECT open, high, low, close, volume, rsi_14 FROM i) ON open, high, low, close, volume, rsi_14
      INTO NAME "column" VALUE value),
q AS (SELECT "column", count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM l WHERE NOT (CAST(value AS VARCHAR) IN ('nan', '-nan')) GROUP BY "column")
SELECT "column", n, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
