-- Every point of every coin answer.
SELECT * EXCLUDE (fetched_ms) FROM (@social_points@)
