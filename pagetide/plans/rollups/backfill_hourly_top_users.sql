SELECT * FROM {{hourly_top_users}}
