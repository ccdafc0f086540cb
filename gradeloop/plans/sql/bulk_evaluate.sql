WITH @first_answers,
to_score AS (
    SELECT pair_id, answered_at, respuesta AS reference_answer, generated_answer
    FROM qa_pairs JOIN first_answers ON question = coalesce(pregunta, '')
),
@scored,
saved AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM qa_results) + row_number() OVER (ORDER BY pair_id)
        AS id
    FROM scored
)
SELECT pair_id, coalesce(answered_at, 3) AS tries, id, generated_answer, direct_score AS score,
    direct_level AS level
FROM qa_pairs LEFT JOIN saved USING (pair_id)
