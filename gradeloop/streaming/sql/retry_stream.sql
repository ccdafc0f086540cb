WITH @messages,
errors AS (
    SELECT *, attempt < 3 AND delay >= 0 AS retried,
        CASE WHEN retried THEN sent_at + to_microseconds(round(delay * 1e6)::BIGINT) END AS due_at
    FROM messages
    WHERE sound AND kind = 'error'
)
SELECT seq, question,
    CASE
        WHEN attempt >= 3 THEN 'discarded'
        WHEN due_at IS NULL THEN 'rejected'
        WHEN due_at <= max(sent_at) OVER () THEN 'released'
        ELSE 'pending'
    END AS state,
    CASE WHEN retried THEN attempt + 1 END AS next_attempt, due_at
FROM errors
