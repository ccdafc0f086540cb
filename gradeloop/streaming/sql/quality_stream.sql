WITH @messages,
to_score AS (
    SELECT seq, attempt, reference_answer, generated_answer
    FROM messages
    WHERE sound AND kind = 'answer'
),
@scored
SELECT seq, stream_score AS score,
    CASE WHEN '' IN (coalesce(reference_answer, ''), coalesce(generated_answer, ''))
        THEN 'respuestas_vacias' END AS score_error,
    CASE WHEN score >= 0.6 THEN 'validated' WHEN attempt < 2 THEN 'retry' ELSE 'discarded' END
        AS decision,
    CASE decision WHEN 'validated' THEN 'resultados-validados' WHEN 'retry' THEN 'preguntas-nuevas'
        END AS topic,
    CASE WHEN decision = 'retry' THEN attempt + 1 END AS next_attempt,
    CASE WHEN decision = 'retry' THEN 'score_bajo' END AS retry_reason
FROM scored
