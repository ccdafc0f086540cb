WITH checked AS (
    SELECT vector_id, reference_vector::DOUBLE[] AS a, answer_vector::DOUBLE[] AS b,
        NOT coalesce(len(a) > 0 AND len(a) = len(b)
            AND len([x FOR x IN a || b IF isfinite(x)]) = 2 * len(a), false) AS failed
    FROM vector_pairs
),
summed AS (
    SELECT *, list_sum([a[i] * b[i] FOR i IN range(1, len(a) + 1)]) AS dot,
        list_sum([x * x FOR x IN a]) * list_sum([x * x FOR x IN b]) AS squares
    FROM checked
)
SELECT vector_id, CASE WHEN failed OR squares = 0 THEN 0 ELSE dot / sqrt(squares) END AS cosine,
    least(greatest(cosine, 0), 1) AS score, failed
FROM summed
