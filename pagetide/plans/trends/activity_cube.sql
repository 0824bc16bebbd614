SELECT
    CAST(grouping(event_date, domain, user_is_bot) AS INTEGER) AS grouping_level,
    event_date,
    domain,
    user_is_bot,
    count(*) AS page_count,
    count(DISTINCT user_id) AS user_count
FROM {{append_event_log}}
GROUP BY CUBE (event_date, domain, user_is_bot)
HAVING count(*) > 0
