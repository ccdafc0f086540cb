WITH @messages
SELECT timezone('UTC', sent_at)::DATE AS utc_day, count(*) FILTER (kind = 'request') AS calls,
    count(*) FILTER (kind = 'error') AS quota_errors, greatest(calls - 250, 0) AS over_quota,
    (list(sent_at ORDER BY sent_at) FILTER (kind = 'request'))[250] AS exhausted_at
FROM messages
WHERE (sound AND kind = 'request') OR topic = 'errores-cuota'
GROUP BY utc_day
