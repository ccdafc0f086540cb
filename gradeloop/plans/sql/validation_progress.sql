WITH @messages,
to_score AS (SELECT * FROM messages WHERE kind = 'answer'),
@scored
SELECT count(*) OVER so_far AS processed, seq,
    count(*) FILTER (sound AND service_score >= 0.6) OVER so_far AS validated,
    count(*) FILTER (sound AND service_score < 0.6 AND attempt < 2) OVER so_far AS retried,
    count(*) FILTER (sound AND service_score < 0.6 AND attempt >= 2) OVER so_far AS discarded,
    100 * validated / processed AS validation_pct
FROM scored
WINDOW so_far AS (ORDER BY seq)
QUALIFY processed % 10 = 0
