-- The poller's high-water-mark de-duplication.
WITH p AS (SELECT id, polled_ms, title,
                  CAST(floor(epoch_us(CAST(published_at AS TIMESTAMPTZ)) / 1000) AS BIGINT) AS timestamp_ms
           FROM news_feed WHERE kind = 'news'),
polls AS (SELECT polled_ms, max(timestamp_ms) AS mx FROM p GROUP BY polled_ms),
marks AS (SELECT polled_ms, max(mx) OVER (ORDER BY polled_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
          FROM polls)
SELECT id, polled_ms, timestamp_ms, title
FROM p JOIN marks USING (polled_ms)
WHERE mark IS NULL OR timestamp_ms > mark
