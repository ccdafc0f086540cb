WITH @messages,
hourly AS (SELECT kind, date_trunc('hour', timezone('UTC', sent_at)) AS utc_hour FROM messages),
all_hours AS (
    SELECT unnest(generate_series(min(utc_hour), max(utc_hour), INTERVAL 1 HOUR)) AS utc_hour
    FROM hourly
),
counted AS (
    SELECT timezone('UTC', utc_hour) AS hour_start,
        count(*) FILTER (kind = 'request') AS requests, count(*) FILTER (kind = 'answer') AS answers,
        count(*) FILTER (kind = 'error') AS errors, count(*) FILTER (kind = 'result') AS results
    FROM all_hours LEFT JOIN hourly USING (utc_hour)
    GROUP BY utc_hour
)
SELECT *, (sum(requests - answers - errors) OVER (ORDER BY hour_start))::BIGINT AS backlog
FROM counted
