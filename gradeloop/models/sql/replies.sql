replies AS (
    SELECT pregunta AS question, intento AS attempt,
        CASE
            WHEN http_status = 200 AND respuesta_llm <> '' THEN 'ok'
            WHEN http_status = 200 THEN 'sin_respuesta'
            WHEN http_status = 429 THEN 'cuota'
            WHEN http_status IN (500, 503) THEN 'sobrecarga'
            ELSE 'desconocido'
        END AS recorded,
        CASE WHEN recorded = 'ok' THEN respuesta_llm END AS reply,
        CASE WHEN recorded <> 'ok' THEN error_mensaje END AS reply_error
    FROM llm_replies
    QUALIFY row_number() OVER (PARTITION BY pregunta, intento ORDER BY reply_id) = 1
)
