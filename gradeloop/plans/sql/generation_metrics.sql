WITH @messages,
@replies
SELECT count(*) AS processed,
    count(*) FILTER (sound AND recorded = 'ok') AS succeeded,
    count(*) FILTER (sound AND recorded = 'cuota') AS quota_errors,
    count(*) FILTER (sound AND recorded = 'sobrecarga') AS overload_errors,
    count(*) FILTER (sound) - succeeded - quota_errors - overload_errors AS other_errors,
    count(*) FILTER (NOT sound) AS broken,
    100 * succeeded / nullif(processed, 0) AS success_pct
FROM messages LEFT JOIN replies USING (question, attempt)
WHERE kind = 'request'
