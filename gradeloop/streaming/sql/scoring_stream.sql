WITH @messages,
to_score AS (SELECT * FROM messages WHERE sound AND kind = 'answer'),
@scored
SELECT seq, 'resultados-validados' AS topic, question, reference_answer, generated_answer,
    service_score AS score, attempt, NULL::VARCHAR AS retry_reason
FROM scored
WHERE service_score >= 0.6
UNION ALL
SELECT seq, 'preguntas-nuevas', question, reference_answer, NULL, NULL, attempt + 1,
    printf('score_bajo_%.4f', service_score)
FROM scored
WHERE service_score < 0.6 AND attempt < 2
