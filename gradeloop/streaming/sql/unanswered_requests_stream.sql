WITH @messages
SELECT seq, question, attempt, sent_at
FROM messages asked
WHERE sound AND kind = 'request' AND NOT EXISTS (
    SELECT * FROM messages response
    WHERE response.sound AND response.kind IN ('answer', 'error')
        AND response.question = asked.question
        AND response.sent_at BETWEEN asked.sent_at AND asked.sent_at + INTERVAL 60 SECOND
)
