WITH @evaluations,
classed AS (
    SELECT titulo || ' ' || contenido AS question, arg_min(clase, row_id) AS listed_as
    FROM corpus_rows
    WHERE question IS NOT NULL AND clase BETWEEN 1 AND 10
    GROUP BY question
),
placed AS (SELECT * FROM evaluations LEFT JOIN classed USING (question))
SELECT range::INTEGER AS class_id,
    (SELECT count(*) FROM classed WHERE classed.listed_as = range) AS corpus_questions,
    count(DISTINCT question) AS evaluated_questions, count(id) AS evaluations,
    avg(score) AS mean_score, 100 * avg((score >= 0.6)::INTEGER) AS pass_pct
FROM range(0, 11) LEFT JOIN placed ON coalesce(listed_as, 0) = range
GROUP BY range
