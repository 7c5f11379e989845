-- Minutes far from the median of the pair's last 24 hours, by price change or volume.
WITH c AS (SELECT pair, window_start_ms, close, volume, CASE WHEN volume > 0 THEN ln(volume) END AS size,
                  close / lag(close) OVER (PARTITION BY pair ORDER BY window_start_ms) - 1 AS change FROM (@ohlcv@)),
p AS (SELECT *, list(change) FILTER (WHERE change IS NOT NULL) OVER past AS changes,
             list(size) FILTER (WHERE size IS NOT NULL) OVER past AS sizes
      FROM c WINDOW past AS (PARTITION BY pair ORDER BY window_start_ms RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING)),
m AS (SELECT *, list_median(changes) AS mc, list_median(sizes) AS ms FROM p),
d AS (SELECT *, list_median(list_transform(changes, lambda x: abs(x - mc))) AS dc,
             list_median(list_transform(sizes, lambda x: abs(x - ms))) AS ds FROM m),
s AS (SELECT pair, window_start_ms, close, volume, change,
             CASE WHEN len(changes) >= 30 AND dc > 0 THEN (change - mc) / (1.4826 * dc) END AS change_score,
             CASE WHEN len(sizes) >= 30 AND ds > 0 THEN (size - ms) / (1.4826 * ds) END AS volume_score FROM d)
SELECT * FROM s WHERE abs(change_score) > 6 OR volume_score > 6
