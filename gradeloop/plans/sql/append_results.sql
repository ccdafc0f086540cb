WITH @messages
SELECT (SELECT coalesce(max(id), 0) FROM qa_results) + row_number() OVER (ORDER BY seq) AS id,
    question, reference_answer, generated_answer, score,
    CASE WHEN score >= 0.75 THEN 'alta' WHEN score >= 0.5 THEN 'media' ELSE 'baja' END AS level,
    sent_at AS created_at
FROM messages
WHERE storable
