WITH @admitted
SELECT question, request_id, reference_answer, requested_at
FROM admitted
WHERE decision = 'sent'
QUALIFY request_id = min(request_id) OVER (PARTITION BY question)
