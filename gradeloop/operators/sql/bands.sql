bands AS (
    SELECT
        CASE
            WHEN score >= 0.7 THEN '0.7-1.0 (Excelente)'
            WHEN score >= 0.6 THEN '0.6-0.7 (Bueno)'
            WHEN score >= 0.5 THEN '0.5-0.6 (Regular)'
            ELSE '<0.5 (Malo)'
        END AS band,
        count(*) AS n,
        round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS pct
    FROM to_band
    GROUP BY band
)
