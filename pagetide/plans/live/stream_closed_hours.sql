SELECT time_start, domain, count(*) AS page_count
FROM (
    SELECT
        date_trunc('hour', created_at) AS time_start, domain,
        max(created_at) OVER (ORDER BY seq) AS newest_so_far, max(created_at) OVER () AS newest
    FROM {{logged_events}}
)
WHERE newest_so_far < time_start + INTERVAL 7 HOUR AND newest >= time_start + INTERVAL 7 HOUR
GROUP BY ALL
