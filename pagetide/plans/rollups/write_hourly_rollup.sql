SELECT * FROM {{hourly_bot_counts}}
