WITH @cache_history
SELECT count(DISTINCT question_hash) FILTER (lasting) AS entries,
    count(*) FILTER (endpoint = 'verificar' AND hit) AS hits,
    count(*) FILTER (endpoint = 'verificar' AND NOT hit) AS misses,
    hits + misses AS lookups,
    round(10000 * hits / greatest(lookups, 1)) / 100 AS hit_pct
FROM cache_history
