-- RSI histogram of ORBXUSDT in 5-point bins.
SELECT CAST(least(floor(rsi_14 / 5) * 5, 95) AS DOUBLE) AS bin_start, count(*) AS n
FROM (@technical_indicators@) WHERE pair = 'ORBXUSDT' AND candle_seconds = 60 AND rsi_14 IS NOT NULL
GROUP BY 1
