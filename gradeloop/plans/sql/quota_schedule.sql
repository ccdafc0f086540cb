SELECT pregunta AS question, count(DISTINCT request_id) AS requests,
    row_number() OVER (ORDER BY count(DISTINCT request_id) DESC, min(request_id)) AS place,
    ceil(place / 250)::BIGINT AS day_no
FROM question_requests
WHERE pregunta IS NOT NULL AND pregunta NOT IN (SELECT pregunta FROM validated_results)
GROUP BY pregunta
