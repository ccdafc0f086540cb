WITH bad_slots AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, sent_at) AS slot_start, count(*) AS responses,
        count(*) FILTER (topic = 'errores-cuota') AS quota_errors,
        count(*) FILTER (topic = 'errores-sobrecarga') AS overload_errors
    FROM topic_messages
    WHERE topic IN ('respuestas-exitosas', 'errores-cuota', 'errores-sobrecarga')
    GROUP BY slot_start
    HAVING (quota_errors + overload_errors) / responses >= 0.5
),
starts AS (
    SELECT slot_start AS started_at FROM bad_slots
    WHERE slot_start - INTERVAL 10 MINUTE NOT IN (SELECT slot_start FROM bad_slots)
)
SELECT started_at, max(slot_start) + INTERVAL 10 MINUTE AS ended_at,
    sum(responses)::BIGINT AS responses, sum(quota_errors)::BIGINT AS quota_errors,
    sum(overload_errors)::BIGINT AS overload_errors
FROM bad_slots ASOF JOIN starts ON slot_start >= started_at
GROUP BY started_at
