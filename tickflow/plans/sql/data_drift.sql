-- Per-feature drift tests and the drifted share per pair.
WITH f AS (@drift_tests_of_features@)
SELECT * FROM f UNION ALL
SELECT pair, '*' AS feature, NULL AS method, avg(CAST(drifted AS DOUBLE)) AS statistic, NULL AS p_value,
       avg(CAST(drifted AS DOUBLE)) > 0.1 AS drifted
FROM f GROUP BY pair
