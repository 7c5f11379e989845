-- Naive model MAE on each pair's test rows.
SELECT pair, count(*) AS n, avg(abs(target - close)) AS mae FROM (@training_split@) WHERE split = 'test' GROUP BY pair
