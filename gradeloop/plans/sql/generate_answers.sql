WITH @replies
SELECT pair_id, coalesce(recorded, 'desconocido') AS outcome, reply AS generated_answer,
    reply_error AS error_message
FROM qa_pairs LEFT JOIN replies ON question = pregunta AND attempt = 1
