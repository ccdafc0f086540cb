WITH @screened
SELECT row_id, class_id, question, reference_answer FROM screened WHERE flaw IN ('none', 'class')
