-- (coin, score) rows of the model answers.
SELECT answer_id, news_id, coin, score FROM (@parsed_answers@)
