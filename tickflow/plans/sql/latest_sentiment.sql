-- Newest score per coin.
SELECT coin, score, timestamp_ms FROM (@news_sentiment@)
QUALIFY row_number() OVER (PARTITION BY coin ORDER BY timestamp_ms DESC) = 1
