WITH @messages
SELECT count(*) FILTER (storable) AS saved, count(*) - saved AS failed,
    count(DISTINCT question) FILTER (storable AND id IS NULL) AS inserted,
    saved - inserted AS updated
FROM messages LEFT JOIN validated_results ON pregunta = question
WHERE kind = 'result'
