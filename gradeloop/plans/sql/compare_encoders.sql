WITH @messages,
to_score AS (SELECT * FROM messages WHERE sound AND kind = 'answer'),
@scored
SELECT stream_score >= 0.6 AS stream_passes, service_score >= 0.6 AS service_passes,
    count(*) AS answers, avg(abs(stream_score - service_score)) AS mean_gap,
    max(abs(stream_score - service_score)) AS max_gap
FROM scored
GROUP BY ALL
