-- Price changes before and after scored news, in the direction of the score.
WITH c AS (SELECT pair, window_end_ms AS ended, close,
                  regexp_replace(regexp_replace(pair, 'USDT$', ''), 'USD$', '') AS coin FROM (@ohlcv@)),
s AS (SELECT pair, timestamp_ms AS t, score, h AS horizon_min, h * 60000 AS h
      FROM (@news_sentiment@) n JOIN (SELECT DISTINCT pair, coin FROM c) p ON p.coin = n.coin, unnest([5, 15, 60, 240]) u(h)
      WHERE t + h * 60000 <= (SELECT max(ended) FROM c)),
a AS (SELECT s.*, s.t - s.h AS early, s.t + s.h AS late FROM s),
p AS (SELECT a.*, x.close AS p0, y.close AS p1, z.close AS p2
      FROM a ASOF JOIN c x ON x.pair = a.pair AND x.ended <= a.early
             ASOF JOIN c y ON y.pair = a.pair AND y.ended <= a.t
             ASOF JOIN c z ON z.pair = a.pair AND z.ended <= a.late)
SELECT pair, CAST(horizon_min AS INTEGER) AS horizon_min, count(*) AS n, avg(score * (p1 / p0 - 1)) AS mean_before,
       avg(score * (p2 / p1 - 1)) AS mean_after, avg(CASE WHEN score * (p2 / p1 - 1) > 0 THEN 1.0 ELSE 0 END) AS hit_share
FROM p GROUP BY pair, horizon_min
