WITH @first_answers,
to_score AS (
    SELECT pair_id, coalesce(respuesta, '') AS reference_answer, generated_answer
    FROM qa_pairs LEFT JOIN first_answers ON question = coalesce(pregunta, '') AND answered_at = 1
),
@scored
SELECT pair_id, reference_answer, generated_answer,
    CASE WHEN generated_answer IS NOT NULL THEN direct_score END AS score
FROM scored
