SELECT clase AS class_id,
    (row_number() OVER (PARTITION BY clase ORDER BY md5('42:' || row_id)))::INTEGER AS draw_no,
    row_id
FROM corpus_rows
WHERE clase BETWEEN 1 AND 10
QUALIFY draw_no <= 20
