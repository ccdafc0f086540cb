WITH @replies,
to_score AS (
    SELECT pair_id, attempt, respuesta AS reference_answer, reply AS generated_answer
    FROM qa_pairs JOIN replies ON question = pregunta AND attempt IN (1, 2) AND recorded = 'ok'
),
@scored,
both_scores AS (
    SELECT max(stream_score) FILTER (attempt = 1) AS first_score,
        max(stream_score) FILTER (attempt = 2) AS second_score
    FROM scored
    GROUP BY pair_id
)
SELECT len([step FOR step IN range(1, 6) IF first_score >= step / 10])::INTEGER AS tenth,
    count(*) AS retried, count(second_score) AS answered,
    count(*) FILTER (second_score >= 0.6) AS rescued, avg(second_score - first_score) AS mean_gain
FROM both_scores
WHERE first_score < 0.6
GROUP BY tenth
