@replies,
stripped_replies AS (
    SELECT question, attempt,
        regexp_replace(reply, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS stripped
    FROM replies
    WHERE attempt BETWEEN 1 AND 3
),
first_answers AS (
    SELECT question, min(attempt) AS answered_at, arg_min(stripped, attempt) AS generated_answer
    FROM stripped_replies
    WHERE stripped <> ''
    GROUP BY question
)
