WITH @messages,
@replies
SELECT count(*) OVER so_far AS processed, seq,
    count(*) FILTER (sound AND recorded = 'ok') OVER so_far AS succeeded,
    count(*) FILTER (sound AND recorded = 'cuota') OVER so_far AS quota_errors,
    count(*) FILTER (sound AND recorded = 'sobrecarga') OVER so_far AS overload_errors,
    count(*) FILTER (sound) OVER so_far - succeeded - quota_errors - overload_errors
        AS other_errors,
    100 * succeeded / processed AS success_pct
FROM messages LEFT JOIN replies USING (question, attempt)
WHERE kind = 'request'
WINDOW so_far AS (ORDER BY seq)
QUALIFY processed % 10 = 0
