SELECT pair_id, row_number() OVER (ORDER BY pair_id) - 1 AS row_no, pregunta AS question,
    respuesta AS reference_answer
FROM qa_pairs
QUALIFY row_no >= 10
