SELECT
    CAST(created_at AS DATE) AS event_date,
    domain,
    count(*) AS event_count,
    count(*) FILTER (is_repeat) AS repeat_count,
    count(*) FILTER (NOT is_repeat) AS page_count,
    count(*) FILTER (is_repeat) / count(*) AS repeat_share
FROM (SELECT *, seq > min(seq) OVER (PARTITION BY domain, page_id) AS is_repeat FROM {{logged_events}})
GROUP BY ALL
