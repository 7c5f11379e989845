-- Coin answers flattened, one row per point, with answer order.
SELECT request_id, fetched_ms, config.coin AS coin, p.time AS time, p.time * 1000 AS time_ms,
       p.sentiment, p.galaxy_score, p.alt_rank, p.interactions, p.social_dominance,
       p.contributors_active, p.posts_active, p.spam, p.close, p.market_cap, p.volume_24h
FROM (SELECT request_id, fetched_ms, config, unnest(data) AS p FROM social_responses WHERE kind = 'coin')
