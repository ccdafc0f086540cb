SELECT topic, partition_no, count(*) AS messages, min(offset_no) AS first_offset,
    max(offset_no) + 1 AS end_offset,
    (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_total
FROM topic_messages
GROUP BY topic, partition_no
