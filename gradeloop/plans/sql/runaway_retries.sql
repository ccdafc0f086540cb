WITH @messages,
runs AS (
    SELECT *, count(*) FILTER (attempt <= 1) OVER (PARTITION BY question ORDER BY sent_at, seq)
        AS run
    FROM messages
    WHERE sound AND kind = 'request'
)
SELECT first(seq ORDER BY sent_at, seq) AS first_seq, question, count(*) AS requests,
    max(attempt) AS max_attempt, min(sent_at) AS started_at, max(sent_at) AS ended_at
FROM runs
GROUP BY question, run
HAVING count(*) > 3
