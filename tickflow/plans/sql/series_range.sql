-- ORBX series over the last week ending at its newest point.
WITH s AS (SELECT * FROM (@social_ingest@) WHERE coin = 'ORBX')
SELECT coin, time, sentiment, galaxy_score, interactions, close FROM s
WHERE time >= (SELECT max(time) FROM s) - CAST(7 AS BIGINT) * 86400
ORDER BY time
