WITH @messages,
trail AS (
    SELECT *, min(sent_at) FILTER (kind = 'request') OVER (PARTITION BY question) AS first_request_at
    FROM messages
    WHERE sound AND kind IS NOT NULL
)
SELECT question,
    count(*) FILTER (kind = 'request') AS requests, count(*) FILTER (kind = 'answer') AS answers,
    count(*) FILTER (kind = 'error') AS errors, count(*) FILTER (kind = 'result') AS results,
    max(attempt) AS max_attempt, last(topic ORDER BY sent_at, seq) AS last_topic, first_request_at,
    min(sent_at) FILTER (kind = 'result' AND sent_at >= first_request_at) AS validated_at
FROM trail
GROUP BY question, first_request_at
