-- Per coin sentiment over the 24 hours before the newest row.
WITH s AS (@news_sentiment@)
SELECT coin, avg(score) AS avg_sentiment, count(*) FILTER (WHERE score > 0) AS bullish_count,
       count(*) FILTER (WHERE score < 0) AS bearish_count, count(*) AS total_count
FROM s WHERE timestamp_ms > (SELECT max(timestamp_ms) FROM s) - 86400000
GROUP BY coin
