WITH @messages,
@requests
SELECT 'first' AS feed, request_id AS source_id, question, reference_answer, 1 AS attempt,
    requested_at AS event_time, NULL::VARCHAR AS retry_reason
FROM requests
WHERE question IS NOT NULL
UNION ALL
SELECT 'error', seq, question, reference_answer, attempt + 1, sent_at, NULL
FROM messages
WHERE sound AND kind = 'error' AND attempt < 3
UNION ALL
SELECT 'low_score', id, pregunta, respuesta_original, 2, NULL, 'score_bajo'
FROM qa_results
WHERE puntuacion_similitud < 0.6
