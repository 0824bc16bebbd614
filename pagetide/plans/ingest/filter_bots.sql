SELECT * FROM {{logged_events}} WHERE user_is_bot
