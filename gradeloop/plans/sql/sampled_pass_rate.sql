WITH @replies,
drawn AS (SELECT * FROM qa_pairs ORDER BY md5('42:' || pair_id) LIMIT 1000),
to_score AS (
    SELECT respuesta AS reference_answer, reply AS generated_answer
    FROM drawn LEFT JOIN replies ON question = pregunta AND attempt = 1
),
@scored
SELECT (SELECT count(*) FROM qa_pairs) AS population, count(*) AS sampled,
    avg((stream_score >= 0.6)::INTEGER) AS pass_rate
FROM scored
