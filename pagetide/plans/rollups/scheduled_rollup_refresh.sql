SELECT
    time_start,
    domain,
    count(*) FILTER (published_at < time_start + INTERVAL 2 HOUR) AS first_count,
    count(*) FILTER (published_at < time_start + INTERVAL 7 HOUR) AS page_count,
    count(*) FILTER (published_at < time_start + INTERVAL 7 HOUR AND user_is_bot) AS created_by_bots,
    count(*) FILTER (published_at >= time_start + INTERVAL 7 HOUR) AS missed_count
FROM (SELECT *, date_trunc('hour', created_at) AS time_start FROM {{clean_topic_events}})
GROUP BY time_start, domain
