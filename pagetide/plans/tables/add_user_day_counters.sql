SELECT dt, user_id, coalesce(stored.page_count, 0) + coalesce(logged.page_count, 0) AS page_count
FROM stored_user_days AS stored
FULL JOIN {{user_daily_counts}} AS logged USING (dt, user_id)
