screened AS (
    SELECT row_id, clase AS class_id, titulo || ' ' || contenido AS question,
        mejor_respuesta AS reference_answer,
        CASE
            WHEN clase IS NULL OR list_has_any(
                [coalesce(titulo, ''), coalesce(contenido, ''), coalesce(mejor_respuesta, '')],
                ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                 '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']
            ) THEN 'missing'
            WHEN length(question) NOT BETWEEN 20 AND 2000 THEN 'length'
            WHEN clase NOT BETWEEN 1 AND 10 THEN 'class'
            ELSE 'none'
        END AS flaw
    FROM corpus_rows
),
classes AS (SELECT range::INTEGER AS class_id FROM range(1, 11))
