WITH @messages,
to_score AS (SELECT * FROM messages WHERE kind = 'answer'),
@scored
SELECT count(*) AS processed,
    count(*) FILTER (sound AND service_score >= 0.6) AS validated,
    count(*) FILTER (sound AND service_score < 0.6 AND attempt < 2) AS retried,
    count(*) FILTER (sound AND service_score < 0.6 AND attempt >= 2) AS discarded,
    count(*) FILTER (NOT sound) AS broken,
    100 * validated / nullif(processed, 0) AS validation_pct
FROM scored
