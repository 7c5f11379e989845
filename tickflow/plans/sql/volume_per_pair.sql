-- Indicator rows per pair, overall and in the last hour.
WITH i AS (@technical_indicators@)
SELECT pair, count(*) AS n_rows,
       count(*) FILTER (WHERE window_start_ms > (SELECT max(window_start_ms) FROM i) - 3600000) AS n_last_hour
FROM i GROUP BY pair
