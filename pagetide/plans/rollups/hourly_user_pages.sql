SELECT
    date_trunc('hour', created_at) AS time_start,
    user_id,
    user_name,
    count(*) AS page_count,
    list(page_title ORDER BY seq) AS page_titles
FROM {{logged_events}}
WHERE user_name IS NOT NULL
GROUP BY ALL
