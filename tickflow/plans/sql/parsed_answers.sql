-- Valid (coin, score) elements of the model answers, with answer time and position.
WITH obj AS (
    SELECT answer_id, news_id, answered_ms, answer FROM sentiment_answers
    WHERE json_valid(answer) AND json_type(answer) = 'OBJECT' AND json_type(answer, '$.scores') = 'ARRAY'
),
elems AS (
    SELECT answer_id, news_id, answered_ms,
           unnest(list_transform(json_extract(answer, '$.scores[*]'), lambda e, i: {'e': e, 'i': i})) AS x
    FROM obj
)
SELECT answer_id, news_id, answered_ms, x.i AS pos,
       upper(json_extract_string(x.e, '$.coin')) AS coin,
       CASE WHEN json_type(x.e, '$.score') = 'VARCHAR' THEN CAST(json_extract_string(x.e, '$.score') AS INTEGER)
            ELSE CAST(CAST(json_extract_string(x.e, '$.score') AS DOUBLE) AS INTEGER) END AS score
FROM elems
WHERE json_type(x.e) = 'OBJECT'
  AND json_type(x.e, '$.coin') = 'VARCHAR' AND json_extract_string(x.e, '$.coin') <> ''
  AND ((json_type(x.e, '$.score') = 'VARCHAR' AND json_extract_string(x.e, '$.score') IN ('1', '-1'))
       OR (json_type(x.e, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND CAST(json_extract_string(x.e, '$.score') AS DOUBLE) IN (1.0, -1.0)))
