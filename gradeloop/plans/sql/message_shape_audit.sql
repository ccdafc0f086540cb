WITH @messages
SELECT topic, coalesce(array_to_string(list_sort(list_distinct(json_keys(body))), ','), '')
        AS key_names,
    count(*) AS messages, 100 * count(*) / sum(count(*)) OVER (PARTITION BY topic) AS pct,
    min(sent_at) AS first_at, max(sent_at) AS last_at
FROM messages
WHERE body IS NOT NULL
GROUP BY topic, key_names
