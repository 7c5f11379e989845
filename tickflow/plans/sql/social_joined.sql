-- Indicator rows with their coin's social metrics.
WITH indicators AS (@technical_indicators@)
SELECT * FROM (@social_of_indicators@)
