-- Indicator rows with a flag per outlier column.
WITH i AS (@technical_indicators@), b AS (@iqr_bounds@),
p AS (SELECT
    max(lower) FILTER (WHERE "column" = 'open') AS lo_open, max(upper) FILTER (WHERE "column" = 'open') AS up_open,
    max(lower) FILTER (WHERE "column" = 'high') AS lo_high, max(upper) FILTER (WHERE "column" = 'high') AS up_high,
    max(lower) FILTER (WHERE "column" = 'low') AS lo_low, max(upper) FILTER (WHERE "column" = 'low') AS up_low,
    max(lower) FILTER (WHERE "column" = 'close') AS lo_close, max(upper) FILTER (WHERE "column" = 'close') AS up_close,
    max(lower) FILTER (WHERE "column" = 'volume') AS lo_volume, max(upper) FILTER (WHERE "column" = 'volume') AS up_volume,
    max(lower) FILTER (WHERE "column" = 'rsi_14') AS lo_rsi, max(upper) FILTER (WHERE "column" = 'rsi_14') AS up_rsi
  FROM b)
SELECT i.*,
    coalesce(NOT (CAST(open AS VARCHAR) IN ('nan', '-nan')) AND (open < lo_open OR open > up_open), false) AS open_outlier,
    coalesce(NOT (CAST(high AS VARCHAR) IN ('nan', '-nan')) AND (high < lo_high OR high > up_high), false) AS high_outlier,
    coalesce(NOT (CAST(low AS VARCHAR) IN ('nan', '-nan')) AND (low < lo_low OR low > up_low), false) AS low_outlier,
    coalesce(NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AND (close < lo_close OR close > up_close), false) AS close_outlier,
    coalesce(NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan')) AND (volume < lo_volume OR volume > up_volume), false) AS volume_outlier,
    coalesce(NOT (CAST(rsi_14 AS VARCHAR) IN ('nan', '-nan')) AND (rsi_14 < lo_rsi OR rsi_14 > up_rsi), false) AS rsi_14_outlier
FROM i, p
