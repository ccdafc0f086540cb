WITH @screened,
@first_answers,
drawn AS (
    SELECT * FROM screened
    WHERE flaw = 'none'
    QUALIFY row_number() OVER (PARTITION BY class_id ORDER BY md5('42:' || row_id)) <= 1000
),
to_score AS (
    SELECT row_id, reference_answer, generated_answer FROM drawn JOIN first_answers USING (question)
),
@scored
SELECT class_id, count(row_id) AS selected, count(row_id) - count(direct_score) AS failed,
    count(*) FILTER (direct_level = 'alta') AS alta,
    count(*) FILTER (direct_level = 'media') AS media,
    count(*) FILTER (direct_level = 'baja') AS baja,
    avg(direct_score) AS mean_score
FROM classes LEFT JOIN drawn USING (class_id) LEFT JOIN scored USING (row_id)
GROUP BY class_id
