WITH @cache_history
SELECT question_hash, generated_answer, score, access_count
FROM cache_history
WHERE lasting
QUALIFY call_id = max(call_id) OVER (PARTITION BY question_hash)
