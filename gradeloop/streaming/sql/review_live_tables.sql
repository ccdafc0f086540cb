WITH @messages,
@requests,
counters AS (
    SELECT texto_pregunta AS question,
        coalesce(contador_accesos, 1) + count(request_id) AS access_count
    FROM stored_questions LEFT JOIN requests ON requests.question = texto_pregunta
    GROUP BY texto_pregunta, contador_accesos
),
versions AS (
    SELECT seq, question, score, attempt FROM messages WHERE storable
    UNION ALL SELECT NULL, pregunta, score, intentos_realizados FROM validated_results
),
validated AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY question ORDER BY seq DESC NULLS LAST) = 1
)
SELECT question, access_count, score, attempt,
    CASE
        WHEN score IS NULL THEN 'unvalidated'
        WHEN score >= 0.6 THEN 'keep'
        WHEN attempt < 2 THEN 'requeue'
        ELSE 'exhausted'
    END AS action
FROM counters FULL JOIN validated USING (question)
