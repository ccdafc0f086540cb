SELECT id, pregunta AS question, respuesta_original AS reference_answer,
    intentos_realizados + 1 AS attempt, printf('score_bajo_%.4f', round(score, 4)) AS retry_reason,
    TIMESTAMPTZ '2025-03-10 00:00:00+00' AS event_time
FROM validated_results
WHERE score < 0.6 AND intentos_realizados < 2
