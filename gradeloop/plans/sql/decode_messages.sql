WITH @messages
SELECT seq, topic, question, reference_answer, generated_answer, attempt, score,
    delay AS retry_delay_s,
    timezone('UTC', coalesce(
        make_timestamp((try_cast(body ->> 'timestamp' AS DECIMAL(17, 6))::DECIMAL(30, 6)
            * 1000000)::BIGINT),
        try_cast(body ->> 'timestamp' AS TIMESTAMP))) AS event_time,
    CASE WHEN json_type(body, 'error_tipo') = 'VARCHAR' THEN body ->> 'error_tipo' END
        AS error_type,
    CASE WHEN json_type(body, 'error_mensaje') = 'VARCHAR' THEN body ->> 'error_mensaje' END
        AS error_message,
    CASE WHEN json_type(body, 'motivo_reintento') = 'VARCHAR' THEN body ->> 'motivo_reintento' END
        AS retry_reason
FROM messages
WHERE sound
