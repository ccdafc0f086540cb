SELECT pair_id,
    left(pregunta, 200) || CASE WHEN length(pregunta) > 200 THEN '...' ELSE '' END AS question,
    left(respuesta, 200) || CASE WHEN length(respuesta) > 200 THEN '...' ELSE '' END
        AS reference_answer
FROM qa_pairs
ORDER BY pair_id
LIMIT 3
