WITH @cache_history
SELECT call_id, question_hash, hit, generated_answer, score, access_count
FROM cache_history
WHERE endpoint = 'verificar'
