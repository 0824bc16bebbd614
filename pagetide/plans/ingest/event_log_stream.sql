SELECT * EXCLUDE (is_redirect, published_at) FROM {{clean_topic_events}}
