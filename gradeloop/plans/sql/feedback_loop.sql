WITH @attempts
SELECT request_id, attempt, outcome, score, decision FROM attempts
