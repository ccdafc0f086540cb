@requests,
admitted AS (
    SELECT *,
        CASE
            WHEN question IS NULL THEN 'rejected'
            WHEN question IN (SELECT texto_pregunta FROM stored_questions) THEN 'known'
            WHEN broker_down THEN 'failed'
            ELSE 'sent'
        END AS decision
    FROM requests
)
