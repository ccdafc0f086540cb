WITH to_score AS (
    SELECT id, respuesta_original AS reference_answer, respuesta_llm AS generated_answer
    FROM qa_results
),
@scored
SELECT id,
    left(reference_answer, 120) || CASE WHEN length(reference_answer) > 120 THEN '...' ELSE '' END
        AS text1,
    left(generated_answer, 120) || CASE WHEN length(generated_answer) > 120 THEN '...' ELSE '' END
        AS text2,
    service_score AS similarity
FROM scored
