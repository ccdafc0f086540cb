WITH @attempts,
events AS (
    SELECT 'admission' AS stage,
        CASE
            WHEN question IS NULL THEN 'rejected'
            WHEN question IN (SELECT pregunta FROM validated_results) THEN 'known'
            ELSE 'sent'
        END AS counter
    FROM requests
    UNION ALL SELECT 'generation', outcome FROM attempts
    UNION ALL SELECT 'scoring', replace(decision, 'retry', 'retried') FROM attempts
        WHERE outcome = 'ok'
    UNION ALL SELECT 'retry', replace(decision, 'retry', 'retried') FROM attempts
        WHERE outcome IN ('cuota', 'sobrecarga')
    UNION ALL SELECT 'storage', 'saved' FROM attempts WHERE decision = 'validated'
)
SELECT stage, counter, count(*) AS messages,
    100 * messages / sum(messages) OVER (PARTITION BY stage) AS pct
FROM events
GROUP BY stage, counter
