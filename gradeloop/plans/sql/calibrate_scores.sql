WITH @evaluations,
to_score AS (SELECT * FROM evaluations),
@scored,
points AS (
    SELECT 'stream' AS encoder, stream_similarity AS x, score AS y FROM scored
    UNION ALL SELECT 'service', service_similarity, score FROM scored
),
lines AS (
    SELECT encoder, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY encoder
    HAVING count(DISTINCT x) > 1
)
SELECT encoder, count(y) AS examples, slope, intercept,
    sqrt(avg(pow(y - slope * x - intercept, 2))) AS rmse,
    (0.6 - intercept) / nullif(slope, 0) AS threshold
FROM (VALUES ('stream'), ('service')) encoders(encoder)
LEFT JOIN points USING (encoder)
LEFT JOIN lines USING (encoder)
GROUP BY encoder, slope, intercept
