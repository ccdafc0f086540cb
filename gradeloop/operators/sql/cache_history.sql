valid_calls AS (
    SELECT call_id, endpoint, texto_pregunta AS question, respuesta_llm AS generated_answer,
        puntuacion_similitud AS score,
        count(*) FILTER (endpoint = 'limpiar') OVER (ORDER BY call_id) AS clears,
        count(*) FILTER (endpoint = 'limpiar') OVER () AS all_clears
    FROM cache_calls
    WHERE endpoint = 'limpiar'
        OR (endpoint = 'verificar' AND texto_pregunta IS NOT NULL)
        OR (endpoint = 'almacenar' AND texto_pregunta IS NOT NULL AND respuesta_llm IS NOT NULL
            AND puntuacion_similitud IS NOT NULL)
),
traced_calls AS (
    SELECT *, max(call_id) FILTER (endpoint = 'almacenar')
        OVER (PARTITION BY question, clears ORDER BY call_id) AS put_id
    FROM valid_calls
    WHERE endpoint <> 'limpiar'
),
cache_history AS (
    SELECT c.call_id, c.endpoint, md5(c.question) AS question_hash, c.put_id IS NOT NULL AS hit,
        put.generated_answer, put.score,
        CASE WHEN hit THEN row_number() OVER (PARTITION BY c.put_id ORDER BY c.call_id) END
            AS access_count,
        hit AND c.clears = c.all_clears AS lasting
    FROM traced_calls c LEFT JOIN valid_calls put ON put.call_id = c.put_id
)
