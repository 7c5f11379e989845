-- Counts of all and invalid candles, and the first ten messages.
WITH c AS (@check_ohlcv@)
SELECT count(*) AS total_rows, count(*) FILTER (WHERE NOT valid) AS invalid_rows,
       coalesce((SELECT list(pair || '@' || CAST(window_start_ms AS VARCHAR) || ': ' || violations[1] ORDER BY pair, window_start_ms)
                 FROM (SELECT * FROM c WHERE NOT valid ORDER BY pair, window_start_ms LIMIT 10)), []) AS first_errors
FROM c
