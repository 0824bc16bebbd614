SELECT
    time_start,
    CAST(row_number() OVER (PARTITION BY time_start ORDER BY page_count DESC, user_id, user_name) AS INTEGER)
        AS user_rank,
    user_id, user_name, page_count, page_titles
FROM {{hourly_user_pages}}
QUALIFY user_rank <= 20
