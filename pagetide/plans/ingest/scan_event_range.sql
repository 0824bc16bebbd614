SELECT seq, domain, created_at, user_id, user_name, page_title, comment, user_is_bot
FROM {{logged_events}}
WHERE created_at >= TIMESTAMP '2024-01-03 05:00:00' AND created_at < TIMESTAMP '2024-01-03 11:00:00'
