-- KS or normalised Wasserstein test per (pair, feature) of the indicator values.
WITH v AS (@drift_values@),
cnt AS (SELECT pair, feature, value, count(*) FILTER (WHERE sample = 'reference') AS c_ref,
               count(*) FILTER (WHERE sample = 'current') AS c_cur FROM v GROUP BY ALL),
tot AS (SELECT pair, feature, count(*) FILTER (WHERE sample = 'reference') AS n_ref,
               count(*) FILTER (WHERE sample = 'current') AS n_cur,
               stddev_pop(value) FILTER (WHERE sample = 'reference') AS std_ref FROM v GROUP BY ALL),
cum AS (SELECT cnt.*, sum(c_ref) OVER w AS cr, sum(c_cur) OVER w AS cc, lag(value) OVER w AS pv
        FROM cnt WINDOW w AS (PARTITION BY pair, feature ORDER BY value ROWS UNBOUNDED PRECEDING)),
st AS (SELECT cum.pair, cum.feature, max(abs(cr / n_ref - cc / n_cur)) AS d,
              sum(CASE WHEN pv IS NULL THEN 0 ELSE abs((cr - c_ref) / n_ref - (cc - c_cur) / n_cur) * (value - pv) END) AS w,
              any_value(n_ref) AS n_ref, any_value(n_cur) AS n_cur, any_value(std_ref) AS std_ref
       FROM cum JOIN tot USING (pair, feature) WHERE n_ref > 0 AND n_cur > 0 GROUP BY ALL),
p AS (SELECT *, sqrt(n_ref * n_cur / (n_ref + n_cur)) * d AS lam FROM st),
pv AS (SELECT *, greatest(0.0, least(1.0,
        CASE WHEN lam <= 0 THEN 1.0
             WHEN lam < 1 THEN 1 - sqrt(2 * pi()) / lam * list_sum(list_transform(range(1, 101),
                  lambda k: exp(-((2 * k - 1) ^ 2) * pi() ^ 2 / (8 * lam * lam))))
             ELSE 2 * list_sum(list_transform(range(1, 101), lambda k: (-1) ^ (k - 1) * exp(-2 * k * k * lam * lam)))
        END)) AS p_value FROM p)
SELECT pair, feature, CASE WHEN n_ref <= 1000 THEN 'ks' ELSE 'wasserstein' END AS method,
       CASE WHEN n_ref <= 1000 THEN d ELSE w / nullif(std_ref, 0) END AS statistic,
       CASE WHEN n_ref <= 1000 THEN p_value END AS p_value,
       CASE WHEN n_ref <= 1000 THEN p_value < 0.05 ELSE w / nullif(std_ref, 0) >= 0.1 END AS drifted
FROM pv
