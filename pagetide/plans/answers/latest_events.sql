SELECT * FROM {{logged_events}} ORDER BY created_at DESC, seq DESC LIMIT 10
