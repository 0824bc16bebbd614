SELECT * EXCLUDE (page_titles) FROM {{hourly_top_users}}
