-- Newest metrics per coin.
SELECT coin, time_ms, sentiment, galaxy_score, alt_rank, interactions, social_dominance, close
FROM (@social_ingest@) QUALIFY row_number() OVER (PARTITION BY coin ORDER BY time_ms DESC) = 1
