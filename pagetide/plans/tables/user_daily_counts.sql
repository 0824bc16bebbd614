SELECT CAST(created_at AS DATE) AS dt, user_id, count(*) AS page_count
FROM {{logged_events}}
GROUP BY ALL
