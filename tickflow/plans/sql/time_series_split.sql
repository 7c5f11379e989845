-- Expanding-window folds over the train rows.
WITH t AS (SELECT pair, window_start_ms, ri, CAST(floor(n_rows * 0.8) AS BIGINT) AS n
           FROM (@training_split@) WHERE split = 'train'),
f AS (SELECT * FROM (VALUES (0), (1), (2)) v(fold))
SELECT pair, CAST(fold AS INTEGER) AS fold,
       CASE WHEN ri < n - (3 - fold) * (n // 4) THEN 'train' ELSE 'test' END AS role, window_start_ms
FROM t, f
WHERE ri < n - (2 - fold) * (n // 4)
