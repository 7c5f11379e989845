-- Every point of every topic answer.
SELECT request_id, config.topic AS topic, p.time AS time, p.time * 1000 AS time_ms, p.sentiment,
       p.interactions, p.social_dominance, p.contributors_active, p.posts_active
FROM (SELECT request_id, config, unnest(data) AS p FROM social_responses WHERE kind = 'topic')
