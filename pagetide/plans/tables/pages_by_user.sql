SELECT user_id, page_id, arg_max(created_at, seq) AS dt
FROM {{logged_events}}
GROUP BY user_id, page_id
