WITH to_band AS (SELECT score FROM validated_results),
@bands
SELECT 'topics' AS section, topic AS item, count(*) AS n, NULL::DOUBLE AS figure,
    NULL::VARCHAR AS question, NULL::TIMESTAMPTZ AS created_at
FROM topic_messages
GROUP BY topic
UNION ALL SELECT 'summary', 'count', count(*), NULL, NULL, NULL FROM validated_results
UNION ALL SELECT 'summary', 'mean', NULL, round(avg(score), 4), NULL, NULL FROM validated_results
UNION ALL SELECT 'summary', 'min', NULL, round(min(score), 4), NULL, NULL FROM validated_results
UNION ALL SELECT 'summary', 'max', NULL, round(max(score), 4), NULL, NULL FROM validated_results
UNION ALL SELECT 'bands', band, n, pct, NULL, NULL FROM bands
UNION ALL
SELECT 'latest', place::VARCHAR, NULL, round(score, 4), left(pregunta, 70), fecha_creacion
FROM (
    SELECT *, row_number() OVER (ORDER BY fecha_creacion DESC, id DESC) AS place
    FROM validated_results
)
WHERE place <= 5
