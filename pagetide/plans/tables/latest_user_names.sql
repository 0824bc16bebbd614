SELECT user_id, user_name
FROM page_log
QUALIFY seq = max(seq) OVER (PARTITION BY user_id)
