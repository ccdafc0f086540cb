WITH @messages,
versions AS (
    SELECT seq, question, score FROM messages WHERE storable
    UNION ALL SELECT NULL, pregunta, score FROM validated_results
)
SELECT seq, question, score AS new_score, last(score) OVER earlier AS old_score,
    max(score) OVER earlier AS best_score
FROM versions
WINDOW earlier AS (
    PARTITION BY question ORDER BY seq NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY new_score < old_score
