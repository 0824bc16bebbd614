WITH asked AS (
    SELECT
        request_id,
        endpoint,
        date_trunc('hour', make_timestamp(epoch_us(requested_at))) - to_hours(unnest(range(2, 8))) AS time_start
    FROM api_requests
    WHERE endpoint IN ('domain_stats', 'bot_stats')
),
counts AS (
    SELECT 'domain_stats' AS endpoint, * FROM {{hourly_domain_counts}}
    UNION ALL
    SELECT 'bot_stats', * FROM {{hourly_bot_counts}}
)
SELECT
    request_id,
    time_start,
    time_start + INTERVAL 1 HOUR AS time_end,
    CAST(coalesce(sum(page_count), 0) AS BIGINT) AS page_count,
    count(domain) AS domain_count
FROM asked
LEFT JOIN counts USING (endpoint, time_start)
GROUP BY request_id, time_start
