WITH @admitted
SELECT count(*) AS total,
    count(*) FILTER (decision = 'known') AS known_requests,
    count(*) FILTER (decision IN ('sent', 'failed')) AS new_requests,
    count(*) FILTER (decision IN ('rejected', 'failed')) AS failed_requests,
    100 * known_requests / nullif(total, 0) AS known_pct,
    100 * new_requests / nullif(total, 0) AS new_pct,
    100 * (total - failed_requests) / nullif(total, 0) AS success_pct,
    total / nullif((epoch_us(max(requested_at)) - epoch_us(min(requested_at))) / 1e6, 0)
        AS per_second
FROM admitted
