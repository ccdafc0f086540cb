WITH @messages,
@replies,
to_score AS (
    SELECT seq, reference_answer, generated_answer FROM messages WHERE sound AND kind = 'answer'
),
@scored
SELECT
    CASE kind
        WHEN 'request' THEN 'generation' WHEN 'answer' THEN 'scoring' WHEN 'error' THEN 'retry'
        ELSE 'storage'
    END AS stage,
    CASE
        WHEN NOT sound THEN 'broken'
        WHEN kind = 'request' THEN coalesce(recorded, 'desconocido')
        WHEN kind = 'answer' AND service_score >= 0.6 THEN 'validated'
        WHEN kind = 'answer' AND attempt < 2 THEN 'retried'
        WHEN kind = 'answer' OR (kind = 'error' AND attempt >= 3) THEN 'discarded'
        WHEN kind = 'error' AND delay >= 0 THEN 'retried'
        WHEN storable THEN 'saved'
        ELSE 'failed'
    END AS counter,
    count(*) AS messages
FROM messages LEFT JOIN replies USING (question, attempt) LEFT JOIN scored USING (seq)
WHERE kind IS NOT NULL
GROUP BY stage, counter
