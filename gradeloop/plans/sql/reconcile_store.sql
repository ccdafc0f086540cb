WITH @messages,
last_sent AS (
    SELECT * FROM messages WHERE storable QUALIFY seq = max(seq) OVER (PARTITION BY question)
)
SELECT coalesce(m.question, v.pregunta) AS question,
    CASE
        WHEN v.id IS NULL THEN 'missing'
        WHEN m.seq IS NULL THEN 'table_only'
        WHEN m.generated_answer = v.respuesta_llm AND m.score = v.score THEN 'same'
        ELSE 'differs'
    END AS state,
    m.seq AS last_seq, m.score AS message_score, v.score AS stored_score
FROM last_sent m FULL JOIN validated_results v ON m.question = v.pregunta
