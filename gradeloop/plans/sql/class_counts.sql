WITH @screened
SELECT class_id, count(*) FILTER (flaw = 'none') AS available, least(available, 1000) AS selected
FROM classes LEFT JOIN screened USING (class_id)
GROUP BY class_id
