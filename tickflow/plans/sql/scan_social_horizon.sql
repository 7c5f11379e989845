-- ORBX metrics over the 30 days before the newest metric time.
WITH s AS (@social_ingest@)
SELECT time_ms, sentiment, galaxy_score, alt_rank, interactions, social_dominance, contributors_active,
       posts_active, close
FROM s WHERE coin = 'ORBX' AND time_ms > (SELECT max(time_ms) FROM s) - CAST(30 AS BIGINT) * 86400000
ORDER BY time_ms
