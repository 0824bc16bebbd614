SELECT
    page_title,
    count(DISTINCT domain) AS domain_count,
    count(DISTINCT user_id) AS user_count,
    first(domain ORDER BY created_at, seq) AS first_domain,
    min(created_at) AS first_created_at,
    (epoch_us(max(reached_at)) - epoch_us(min(created_at))) // 1000000 AS spread_seconds
FROM (SELECT *, min(created_at) OVER (PARTITION BY page_title, domain) AS reached_at FROM {{logged_events}})
WHERE page_title <> ''
GROUP BY page_title
HAVING domain_count > 1
