WITH delays AS (
    SELECT domain, max(epoch_us(created_at)) OVER (ORDER BY seq) - epoch_us(created_at) AS delay FROM page_log
)
SELECT
    domain,
    count(*) AS event_count,
    count(*) FILTER (delay > 0) AS behind_count,
    count(*) FILTER (delay > 3600000000) AS over_1h_count,
    count(*) FILTER (delay > 7 * 3600000000) AS over_7h_count,
    max(delay) // 1000000 AS max_delay_seconds
FROM delays
GROUP BY domain
