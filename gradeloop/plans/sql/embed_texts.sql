WITH words AS (
    SELECT pair_id, unnest(regexp_extract_all(lower(respuesta), '[\p{L}\p{N}]+')) AS token
    FROM qa_pairs
),
counts AS (
    SELECT pair_id, count(token)::INTEGER AS tokens, count(service_vector)::INTEGER AS known_tokens,
        list(service_vector) FILTER (service_vector IS NOT NULL) AS vectors
    FROM qa_pairs LEFT JOIN words USING (pair_id) LEFT JOIN encoder_weights USING (token)
    GROUP BY pair_id
)
SELECT pair_id, tokens, known_tokens,
    [coalesce(list_avg([vector[place]::DOUBLE FOR vector IN vectors]), 0)::FLOAT
        FOR place IN range(1, 65)] AS embedding
FROM counts
