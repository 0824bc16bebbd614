SELECT seq, domain, created_at, page_id, page_title, comment, user_id, user_name, user_is_bot, event_date
FROM {{clean_topic_events}}
