WITH @attempts,
passed AS (
    SELECT question, request_id, requests.reference_answer, reply, score, attempt
    FROM attempts JOIN requests USING (request_id) JOIN replies USING (question, attempt)
    WHERE decision = 'validated'
)
SELECT pregunta, respuesta_original, respuesta_llm, score, intentos_realizados, fecha_creacion
FROM validated_results
UNION ALL
SELECT question, arg_min(reference_answer, request_id), arg_max(reply, request_id),
    arg_max(score, request_id), arg_max(attempt, request_id), TIMESTAMPTZ '2025-03-10 00:00:00Z'
FROM passed
GROUP BY question
