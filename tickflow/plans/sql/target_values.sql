-- Target values (close five rows later) in long form with their half.
WITH h AS (SELECT *, row_number() OVER (PARTITION BY pair ORDER BY window_start_ms) - 1 AS ri,
                  count(*) OVER (PARTITION BY pair) AS n,
                  lead(close, 5) OVER (PARTITION BY pair ORDER BY window_start_ms) AS target
           FROM (@technical_indicators@))
SELECT pair, CASE WHEN ri < n // 2 THEN 'reference' ELSE 'current' END AS sample, 'target' AS feature,
       target AS value
FROM h WHERE target IS NOT NULL AND NOT (CAST(target AS VARCHAR) IN ('nan', '-nan'))
