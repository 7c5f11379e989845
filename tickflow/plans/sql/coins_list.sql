-- Top ten coins by galaxy score.
SELECT CAST(row_number() OVER (ORDER BY galaxy_score DESC NULLS LAST, coin) AS INTEGER) AS rank,
       coin, galaxy_score, alt_rank, sentiment, time_ms
FROM (@latest_social@) QUALIFY rank <= 10
