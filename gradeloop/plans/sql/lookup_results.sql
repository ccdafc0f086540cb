SELECT id, pregunta AS question, respuesta_original AS reference_answer,
    respuesta_llm AS generated_answer, puntuacion_similitud AS score, nivel AS level,
    creado_en AS created_at
FROM qa_results
WHERE id IN (7, 101, 707, 2020, 5050)
