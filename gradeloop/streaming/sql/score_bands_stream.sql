WITH @messages,
versions AS (
    SELECT seq, question, score FROM messages WHERE storable
    UNION ALL SELECT NULL, pregunta, score FROM validated_results
),
to_band AS (SELECT last(score ORDER BY seq NULLS FIRST) AS score FROM versions GROUP BY question),
@bands
SELECT band, n AS questions, pct FROM bands
