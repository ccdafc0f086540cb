WITH @screened,
placed AS (SELECT flaw, row_number() OVER (PARTITION BY flaw, class_id) AS place FROM screened)
SELECT count(*) AS loaded,
    count(*) FILTER (flaw = 'missing') AS removed_missing,
    count(*) FILTER (flaw = 'length') AS removed_length,
    count(*) FILTER (flaw = 'class') AS removed_class,
    count(*) FILTER (flaw = 'none' AND place > 1000) AS removed_cap,
    count(*) FILTER (flaw = 'none' AND place <= 1000) AS kept
FROM placed
