WITH @cache_history,
@requests,
@replies,
saved AS (
    SELECT question_hash, generated_answer, score, access_count, 0 AS misses
    FROM cache_history
    WHERE lasting
    QUALIFY call_id = max(call_id) OVER (PARTITION BY question_hash)
),
visits AS (
    SELECT *, md5(question) AS question_hash,
        row_number() OVER (PARTITION BY question ORDER BY request_id) AS attempt
    FROM requests
    WHERE question IS NOT NULL
),
to_score AS (
    SELECT question_hash, attempt, reference_answer, reply AS generated_answer
    FROM visits JOIN replies USING (question, attempt)
    WHERE recorded = 'ok' AND question_hash NOT IN (SELECT question_hash FROM saved)
    QUALIFY attempt = min(attempt) OVER (PARTITION BY question)
),
@scored,
entries AS (
    SELECT * FROM saved
    UNION ALL SELECT question_hash, generated_answer, direct_score, 1, attempt FROM scored
),
served AS (SELECT question_hash, count(*) AS n FROM visits GROUP BY question_hash)
SELECT question_hash, coalesce(n - entries.misses, 0) AS hits,
    coalesce(entries.misses, n) AS misses, generated_answer, score,
    entries.access_count + hits AS access_count
FROM entries FULL JOIN served USING (question_hash)
