WITH @requests,
@replies,
visits AS (
    SELECT *, row_number() OVER (PARTITION BY question ORDER BY request_id) AS visit
    FROM requests
    WHERE question IS NOT NULL
),
to_score AS (
    SELECT question, reference_answer, reply AS generated_answer
    FROM visits JOIN replies USING (question)
    WHERE visit = 1 AND attempt = 1 AND recorded = 'ok'
),
@scored
SELECT request_id, direct_score IS NOT NULL AND visit > 1 AS hit, generated_answer,
    direct_score AS score, CASE WHEN direct_score IS NOT NULL THEN visit END AS access_count
FROM visits LEFT JOIN scored USING (question)
