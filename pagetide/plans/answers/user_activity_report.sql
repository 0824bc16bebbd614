SELECT user_id, coalesce(user_name, 'Unknown') AS user_name, page_count
FROM {{user_range_totals}}
JOIN {{latest_user_names}} USING (user_id)
ORDER BY page_count DESC, user_id
