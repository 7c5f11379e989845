-- Rows of the relation indicators, left-joined to the coin's first social point of the hour.
WITH hs AS (SELECT coin, time_ms // 3600000 * 3600000 AS hr, sentiment, galaxy_score, alt_rank, interactions,
                   social_dominance
            FROM (@social_ingest@)
            QUALIFY row_number() OVER (PARTITION BY coin, time_ms // 3600000 ORDER BY time_ms) = 1)
SELECT i.*, hs.sentiment, hs.galaxy_score, hs.alt_rank, hs.interactions, hs.social_dominance
FROM indicators i
LEFT JOIN hs ON hs.coin = regexp_replace(regexp_replace(i.pair, 'USDT$', ''), 'USD$', '')
            AND hs.hr = i.window_start_ms // 3600000 * 3600000
