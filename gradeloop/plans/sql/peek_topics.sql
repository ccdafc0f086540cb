SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY seq))::INTEGER AS place, seq, sent_at,
    payload
FROM topic_messages
QUALIFY place <= 5
