WITH sides AS (
    SELECT id, true AS human, respuesta_original AS text FROM qa_results
    UNION ALL SELECT id, false, respuesta_llm FROM qa_results
),
words AS (
    SELECT id, human, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS token FROM sides
),
buckets AS (
    SELECT id, count(*) FILTER (human) AS a, count(*) FILTER (NOT human) AS b
    FROM words
    GROUP BY id, ('0x' || left(md5(token), 8))::BIGINT % 384
)
SELECT id, coalesce(sum(a * b) / nullif(sqrt(sum(a * a) * sum(b * b)), 0), 0) AS score
FROM qa_results LEFT JOIN buckets USING (id)
GROUP BY id
