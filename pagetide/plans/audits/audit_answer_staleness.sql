WITH events AS MATERIALIZED (
    SELECT * FROM {{clean_topic_events}}
), requests AS (
    SELECT *, make_timestamp(epoch_us(requested_at)) AS moment, date_trunc('hour', moment) AS refresh FROM api_requests
)
SELECT request_id, endpoint, count(seq) FILTER (published_at < moment) AS served_count, count(seq) AS final_count
FROM requests LEFT JOIN events USING (domain)
WHERE endpoint = 'domain_count' AND domain IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT request_id, endpoint, count(DISTINCT e.page_id) FILTER (published_at < moment), count(DISTINCT e.page_id)
FROM requests LEFT JOIN events e USING (user_id)
WHERE endpoint = 'pages_by_user' AND user_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT request_id, endpoint, count(seq) FILTER (published_at < moment), count(seq)
FROM requests LEFT JOIN events ON event_date BETWEEN start_date AND end_date
WHERE endpoint = 'user_activity' AND start_date IS NOT NULL AND end_date IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT
    request_id, endpoint,
    count(seq) FILTER (published_at < refresh AND (endpoint = 'domain_stats' OR user_is_bot)),
    count(seq) FILTER (endpoint = 'domain_stats' OR user_is_bot)
FROM requests LEFT JOIN events ON created_at >= refresh - INTERVAL 7 HOUR AND created_at < refresh - INTERVAL 1 HOUR
WHERE endpoint IN ('domain_stats', 'bot_stats')
GROUP BY ALL
