message_bodies AS (
    SELECT *,
        CASE WHEN json_valid(payload) THEN
            CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END
        END AS body,
        CASE
            WHEN topic = 'preguntas-nuevas' THEN 'request'
            WHEN topic = 'respuestas-exitosas' THEN 'answer'
            WHEN topic IN ('errores-cuota', 'errores-sobrecarga') THEN 'error'
            WHEN topic = 'resultados-validados' THEN 'result'
        END AS kind
    FROM topic_messages
),
message_values AS (
    SELECT *,
        coalesce(json_extract(body, '$.pregunta'), '""') AS question_json,
        coalesce(json_extract(body, '$.respuesta_original'),
            json_extract(body, '$.respuesta_yahoo'), '""') AS reference_json,
        coalesce(json_extract(body, '$.respuesta_llm'), '""') AS answer_json,
        json_extract(body, '$.intento') AS attempt_json,
        CASE kind
            WHEN 'request' THEN coalesce(
                json_extract(body, '$.reintentos'), json_extract(body, '$.intentos'), '0')
            WHEN 'error' THEN coalesce(json_extract(body, '$.intentos'), '1')
            ELSE coalesce(json_extract(body, '$.intentos_realizados'), '1')
        END AS counter_json,
        try_cast(coalesce(json_extract(body, '$.score'), '0') ->> '$' AS DOUBLE) AS any_score,
        try_cast(
            CASE WHEN json_type(body, '$.retry_delay') = 'OBJECT'
                THEN coalesce(json_extract(body, '$.retry_delay.seconds'), '60')
                ELSE coalesce(json_extract(body, '$.retry_delay'), '60')
            END ->> '$' AS DOUBLE) AS any_delay
    FROM message_bodies
),
messages AS (
    SELECT seq, topic, kind, sent_at, payload, body,
        CASE WHEN json_type(question_json) = 'VARCHAR' THEN question_json ->> '$' END AS question,
        CASE WHEN json_type(reference_json) = 'VARCHAR' THEN reference_json ->> '$' END
            AS reference_answer,
        CASE WHEN json_type(answer_json) = 'VARCHAR' THEN answer_json ->> '$' END
            AS generated_answer,
        try_cast(
            try_cast(regexp_extract(coalesce(attempt_json, counter_json) ->> '$', '^-?[0-9]+$')
                AS INTEGER)::BIGINT
            + CASE WHEN attempt_json IS NULL AND kind = 'request' THEN 1 ELSE 0 END
            AS INTEGER) AS attempt,
        CASE WHEN isfinite(any_score) THEN any_score END AS score,
        CASE WHEN isfinite(any_delay) THEN any_delay END AS delay,
        body IS NOT NULL AND question IS NOT NULL AND attempt IS NOT NULL AS sound,
        sound AND kind = 'result' AND reference_answer IS NOT NULL
            AND generated_answer IS NOT NULL AND score IS NOT NULL AS storable
    FROM message_values
)
