-- Posts and distinct UTC days.
SELECT count(*) AS total_news, count(DISTINCT timestamp_ms // 86400000) AS days_collected FROM (@news_ingest@)
