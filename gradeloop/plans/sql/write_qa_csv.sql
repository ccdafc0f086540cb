SELECT nullif(pregunta, '') AS question, nullif(respuesta, '') AS reference_answer FROM qa_pairs
