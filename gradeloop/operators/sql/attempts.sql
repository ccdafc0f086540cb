@requests,
@replies,
to_score AS (
    SELECT request_id, attempt, reference_answer, reply AS generated_answer,
        coalesce(recorded, 'desconocido') AS outcome
    FROM (
        SELECT *, unnest([1, 2, 3]) AS attempt
        FROM requests
        WHERE question IS NOT NULL AND question NOT IN (SELECT pregunta FROM validated_results)
    )
    LEFT JOIN replies USING (question, attempt)
),
@scored,
possible_attempts AS (
    SELECT request_id, attempt, outcome, CASE WHEN outcome = 'ok' THEN stream_score END AS score,
        CASE
            WHEN score >= 0.6 THEN 'validated'
            WHEN score < 0.6 AND attempt = 1 THEN 'retry'
            WHEN outcome IN ('cuota', 'sobrecarga') AND attempt <= 2 THEN 'retry'
            ELSE 'discarded'
        END AS decision
    FROM scored
),
attempts AS (
    SELECT * FROM possible_attempts
    QUALIFY attempt <= min(attempt) FILTER (decision <> 'retry') OVER (PARTITION BY request_id)
)
