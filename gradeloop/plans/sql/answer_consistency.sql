WITH @evaluations,
to_score AS (
    SELECT question, a.generated_answer AS reference_answer, b.generated_answer
    FROM evaluations a JOIN evaluations b USING (question)
    WHERE a.id < b.id
),
@scored,
pair_means AS (SELECT question, avg(service_similarity) AS consistency FROM scored GROUP BY question)
SELECT question, count(*) AS answers, consistency, max(score) - min(score) AS score_range
FROM evaluations JOIN pair_means USING (question)
GROUP BY question, consistency
