WITH @requests,
visits AS (
    SELECT epoch_us(requested_at) AS asked, lag(epoch_us(requested_at)) OVER in_turn AS previous,
        lead(epoch_us(requested_at)) OVER in_turn AS following,
        max(epoch_us(requested_at)) OVER () AS finish
    FROM requests
    WHERE question IS NOT NULL
    WINDOW in_turn AS (PARTITION BY question ORDER BY requested_at, request_id)
)
SELECT idle_s, count(asked) AS requests, count(*) FILTER (asked - previous <= idle_s * 1e6) AS hits,
    100 * hits / nullif(count(asked), 0) AS hit_pct,
    sum(least(coalesce(following, finish) - asked, idle_s * 1e6))
        / nullif(max(asked) - min(asked), 0) AS mean_entries
FROM unnest([60, 600, 3600, 21600, 86400, 604800]) limits(idle_s) LEFT JOIN visits ON true
GROUP BY idle_s
