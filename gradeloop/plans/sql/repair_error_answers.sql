WITH @first_answers,
damaged AS (SELECT * FROM qa_results WHERE starts_with(respuesta_llm, '[ERROR:')),
to_score AS (
    SELECT id, respuesta_original AS reference_answer, generated_answer
    FROM damaged JOIN first_answers ON question = pregunta
),
@scored
SELECT id, direct_score IS NOT NULL AS repaired, generated_answer, direct_score AS score,
    direct_level AS level
FROM damaged LEFT JOIN scored USING (id)
