WITH @evaluations
SELECT range::INTEGER AS threshold_pct, count(id) AS answers, count(DISTINCT question) AS questions,
    100 * count(id) / (SELECT nullif(count(*), 0) FROM evaluations) AS answer_pct,
    100 * count(DISTINCT question) / (SELECT nullif(count(DISTINCT question), 0) FROM evaluations)
        AS question_pct
FROM range(0, 101, 5) LEFT JOIN evaluations ON score >= range / 100
GROUP BY range
