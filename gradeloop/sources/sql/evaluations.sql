evaluations AS (
    SELECT id, pregunta AS question, respuesta_original AS reference_answer,
        respuesta_llm AS generated_answer, puntuacion_similitud AS score, creado_en AS created_at
    FROM qa_results
    WHERE NOT starts_with(respuesta_llm, '[ERROR:')
)
