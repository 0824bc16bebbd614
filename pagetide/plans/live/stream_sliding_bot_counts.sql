SELECT
    window_start,
    window_start + INTERVAL 6 HOUR AS window_end,
    domain,
    count(*) AS page_count,
    count(*) FILTER (user_is_bot) AS created_by_bots,
    count(*) FILTER (user_is_bot) / count(*) AS bot_share
FROM (SELECT *, date_trunc('hour', created_at) - to_hours(unnest(range(6))) AS window_start FROM {{logged_events}})
GROUP BY window_start, domain
