SELECT user_id, dt, page_count, coalesce(user_name, 'Unknown') AS user_name
FROM stored_user_days
LEFT JOIN stored_users USING (user_id)
