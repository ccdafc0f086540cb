WITH @messages,
@replies
SELECT seq, question, reference_answer, attempt, coalesce(recorded, 'desconocido') AS outcome,
    CASE recorded
        WHEN 'ok' THEN 'respuestas-exitosas'
        WHEN 'cuota' THEN 'errores-cuota'
        WHEN 'sobrecarga' THEN 'errores-sobrecarga'
    END AS topic,
    reply AS generated_answer,
    CASE WHEN recorded IN ('cuota', 'sobrecarga') THEN coalesce(reply_error, '') END AS error_message
FROM messages LEFT JOIN replies USING (question, attempt)
WHERE sound AND kind = 'request'
