WITH @admitted,
sent AS (
    SELECT request_id, 'preguntas-nuevas' AS topic, 1 AS attempt, reference_answer,
        requested_at AS event_time
    FROM admitted
    WHERE decision = 'sent'
)
SELECT request_id, question, decision, topic, attempt, sent.reference_answer, event_time
FROM admitted LEFT JOIN sent USING (request_id)
