texts AS (
    SELECT reference_answer AS text FROM to_score UNION SELECT generated_answer FROM to_score
),
text_tokens AS (
    SELECT md5(text) AS text_key, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS token
    FROM texts
),
token_values AS (
    SELECT text_key, generate_subscripts(stream_vector, 1) AS place,
        unnest(stream_vector)::DOUBLE AS stream_value,
        unnest(service_vector)::DOUBLE AS service_value
    FROM text_tokens JOIN encoder_weights USING (token)
),
text_vectors AS (
    SELECT text_key, list(stream_mean ORDER BY place) AS stream_vector,
        list(service_mean ORDER BY place) AS service_vector
    FROM (
        SELECT text_key, place, avg(stream_value) AS stream_mean, avg(service_value) AS service_mean
        FROM token_values
        GROUP BY ALL
    )
    GROUP BY ALL
),
scored AS (
    SELECT to_score.*,
        coalesce(list_cosine_similarity(a.stream_vector, b.stream_vector), 0) AS stream_similarity,
        coalesce(list_cosine_similarity(a.service_vector, b.service_vector), 0)
            AS service_similarity,
        round(stream_similarity, 4) AS stream_score,
        greatest(service_similarity, 0) AS direct_score,
        round(direct_score, 4) AS service_score,
        CASE WHEN direct_score >= 0.75 THEN 'alta' WHEN direct_score >= 0.5 THEN 'media' ELSE 'baja'
        END AS direct_level
    FROM to_score
    LEFT JOIN text_vectors a ON a.text_key = md5(reference_answer)
    LEFT JOIN text_vectors b ON b.text_key = md5(generated_answer)
)
