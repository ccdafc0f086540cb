SELECT id, texto_pregunta AS question, count(DISTINCT request_id) AS new_accesses,
    coalesce(contador_accesos, 1) + new_accesses AS access_count,
    greatest(fecha_actualizacion, max(requested_at)) AS updated_at
FROM stored_questions LEFT JOIN question_requests ON pregunta = texto_pregunta
GROUP BY id, texto_pregunta, contador_accesos, fecha_actualizacion
