WITH @attempts
SELECT request_id,
    coalesce(decision, CASE WHEN question IS NULL THEN 'rejected' ELSE 'known' END) AS state,
    coalesce(attempt, 0) AS attempts, score
FROM requests LEFT JOIN (SELECT * FROM attempts WHERE decision <> 'retry') USING (request_id)
