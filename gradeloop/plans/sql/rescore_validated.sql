WITH to_score AS (
    SELECT id, score AS old_score, respuesta_original AS reference_answer,
        respuesta_llm AS generated_answer
    FROM validated_results
),
@scored
SELECT id, old_score, stream_score AS new_score,
    CASE
        WHEN old_score >= 0.6 AND new_score >= 0.6 THEN 'still_passes'
        WHEN old_score >= 0.6 THEN 'now_fails'
        WHEN new_score >= 0.6 THEN 'now_passes'
        ELSE 'still_fails'
    END AS verdict
FROM scored
