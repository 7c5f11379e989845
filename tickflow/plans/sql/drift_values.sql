-- Indicator values in long form with their half (reference before the pair's median time).
WITH h AS (SELECT *, row_number() OVER (PARTITION BY pair ORDER BY window_start_ms) - 1 AS ri,
                  count(*) OVER (PARTITION BY pair) AS n FROM (@technical_indicators@)),
t AS (SELECT pair, CASE WHEN ri < n // 2 THEN 'reference' ELSE 'current' END AS sample,
             close, volume, rsi_14, macd FROM h)
SELECT * FROM (UNPIVOT t ON close, volume, rsi_14, macd INTO NAME feature VALUE value)
WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
