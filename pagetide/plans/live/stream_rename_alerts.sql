SELECT
    seq,
    user_id,
    coalesce(lag(page_log.user_name) OVER (PARTITION BY user_id ORDER BY seq), stored_users.user_name) AS old_name,
    page_log.user_name AS new_name
FROM page_log
LEFT JOIN stored_users USING (user_id)
WHERE page_log.user_name IS NOT NULL
QUALIFY old_name <> new_name
