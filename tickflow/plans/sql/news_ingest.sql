-- News posts, one row per id from the latest poll.
SELECT id, title, metadata.description AS description, published_at,
       CAST(floor(epoch_us(CAST(published_at AS TIMESTAMPTZ)) / 1000) AS BIGINT) AS timestamp_ms
FROM news_feed WHERE kind = 'news'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_ms DESC) = 1
