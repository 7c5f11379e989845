-- Price range violations per column of the final candles.
WITH c AS (@final_candles@),
g AS (SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE NOT (CAST(open AS VARCHAR) IN ('nan', '-nan')) AND open < 0) AS open_b, count(*) FILTER (WHERE NOT (CAST(open AS VARCHAR) IN ('nan', '-nan')) AND open > 1e9) AS open_a,
    count(*) FILTER (WHERE NOT (CAST(high AS VARCHAR) IN ('nan', '-nan')) AND high < 0) AS high_b, count(*) FILTER (WHERE NOT (CAST(high AS VARCHAR) IN ('nan', '-nan')) AND high > 1e9) AS high_a,
    count(*) FILTER (WHERE NOT (CAST(low AS VARCHAR) IN ('nan', '-nan')) AND low < 0) AS low_b, count(*) FILTER (WHERE NOT (CAST(low AS VARCHAR) IN ('nan', '-nan')) AND low > 1e9) AS low_a,
    count(*) FILTER (WHERE NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AND close < 0) AS close_b, count(*) FILTER (WHERE NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AND close > 1e9) AS close_a
  FROM c)
SELECT x."column", x.below_min, x.above_max, total_rows, open_b + high_b + low_b + close_b AS invalid_rows,
       total_rows - (open_b + high_b + low_b + close_b) AS valid_rows
FROM g, (SELECT 'open' AS "column", open_b AS below_min, open_a AS above_max FROM g UNION ALL
         SELECT 'high', high_b, high_a FROM g UNION ALL SELECT 'low', low_b, low_a FROM g UNION ALL
         SELECT 'close', close_b, close_a FROM g) x
