WITH @evaluations,
dated AS (SELECT timezone('UTC', created_at)::DATE AS utc_day, score FROM evaluations)
SELECT utc_day, count(*) AS evaluations, avg(score) AS mean_score, min(score) AS min_score,
    max(score) AS max_score, 100 * avg((score >= 0.6)::INTEGER) AS pass_pct,
    (SELECT avg(w.score) FROM dated w WHERE w.utc_day BETWEEN d.utc_day - 6 AND d.utc_day)
        AS week_mean
FROM dated d
GROUP BY utc_day
