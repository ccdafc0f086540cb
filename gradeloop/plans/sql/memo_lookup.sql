WITH @requests,
entries AS (
    SELECT texto_pregunta AS question, respuesta_llm AS generated_answer,
        puntuacion_similitud AS score
    FROM stored_questions
    WHERE respuesta_llm IS NOT NULL AND NOT isnan(puntuacion_similitud)
)
SELECT request_id, md5(question) AS question_hash, score IS NOT NULL AS hit, generated_answer, score,
    CASE WHEN hit THEN 1 + row_number() OVER (PARTITION BY question ORDER BY request_id) END
        AS access_count
FROM requests LEFT JOIN entries USING (question)
WHERE question IS NOT NULL
