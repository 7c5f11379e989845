-- On-balance volume over each pair's whole history of final minute candles.
WITH m AS (SELECT * FROM (@final_candles@) WHERE candle_seconds = 60),
s AS (SELECT pair, window_start_ms, candle_seconds,
        CASE WHEN lag(window_start_ms) OVER w IS NULL THEN CASE WHEN close IS NULL OR CAST(close AS VARCHAR) IN ('nan', '-nan') THEN 'NaN'::DOUBLE ELSE coalesce(volume, 'NaN'::DOUBLE) END
             WHEN close IS NULL OR (CAST(close AS VARCHAR) IN ('nan', '-nan')) OR lag(close) OVER w IS NULL OR (CAST(lag(close) OVER w AS VARCHAR) IN ('nan', '-nan'))
                  OR volume IS NULL OR (CAST(volume AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE
             ELSE sign(close - lag(close) OVER w) * volume END AS step
      FROM m WINDOW w AS (PARTITION BY pair ORDER BY window_start_ms))
SELECT pair, window_start_ms, candle_seconds,
       CASE WHEN isfinite(sum(step) OVER (PARTITION BY pair ORDER BY window_start_ms))
            THEN sum(step) OVER (PARTITION BY pair ORDER BY window_start_ms) END AS obv
FROM s
