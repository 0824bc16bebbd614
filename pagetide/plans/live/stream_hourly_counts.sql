SELECT
    date_trunc('hour', created_at) AS time_start,
    domain,
    count(*) AS page_count,
    count(*) FILTER (user_is_bot) AS created_by_bots
FROM {{clean_topic_events}}
GROUP BY ALL
