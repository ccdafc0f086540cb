WITH @messages,
responses AS (SELECT * FROM messages WHERE sound AND kind IN ('answer', 'error')),
asked AS (
    SELECT question, sent_at, max(seq) AS request_seq
    FROM messages
    WHERE sound AND kind = 'request'
    GROUP BY ALL
)
SELECT seq, topic, request_seq, epoch_us(r.sent_at) - epoch_us(a.sent_at) AS latency_us
FROM responses r ASOF LEFT JOIN asked a ON r.question = a.question AND r.sent_at >= a.sent_at
