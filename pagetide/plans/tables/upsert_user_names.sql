SELECT * FROM {{latest_user_names}}
UNION ALL
SELECT user_id, user_name FROM stored_users WHERE user_id NOT IN (SELECT user_id FROM page_log)
