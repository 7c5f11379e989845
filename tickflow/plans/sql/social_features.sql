-- Social features, lags and 24-row rolling statistics per candle.
SELECT pair, window_start_ms, sentiment, galaxy_score, alt_rank, interactions, social_dominance,
    lag(sentiment, 1) OVER w AS sentiment_lag_1h, lag(sentiment, 2) OVER w AS sentiment_lag_2h,
    lag(sentiment, 4) OVER w AS sentiment_lag_4h, lag(galaxy_score, 1) OVER w AS galaxy_score_lag_1h,
    lag(galaxy_score, 2) OVER w AS galaxy_score_lag_2h, lag(galaxy_score, 4) OVER w AS galaxy_score_lag_4h,
    avg(sentiment) OVER w24 AS sentiment_mean_24h, stddev_samp(sentiment) OVER w24 AS sentiment_std_24h,
    avg(interactions) OVER w24 AS interactions_mean_24h
FROM (@social_joined@)
WINDOW w AS (PARTITION BY pair ORDER BY window_start_ms),
       w24 AS (PARTITION BY pair ORDER BY window_start_ms ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
