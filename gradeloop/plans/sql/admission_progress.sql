WITH @admitted
SELECT count(*) OVER so_far AS processed, request_id,
    count(*) FILTER (decision = 'known') OVER so_far AS known_requests,
    count(*) FILTER (decision IN ('sent', 'failed')) OVER so_far AS new_requests,
    count(*) FILTER (decision IN ('rejected', 'failed')) OVER so_far AS failed_requests,
    100 * known_requests / processed AS known_pct
FROM admitted
WINDOW so_far AS (ORDER BY request_id)
QUALIFY processed % 50 = 0
