WITH @replies,
to_score AS (
    SELECT respuesta AS reference_answer, reply AS generated_answer
    FROM qa_pairs JOIN replies ON question = pregunta AND attempt = 1 AND recorded = 'ok'
),
@scored,
to_band AS (SELECT stream_score AS score FROM scored),
@bands
SELECT band, n AS answers, pct FROM bands
