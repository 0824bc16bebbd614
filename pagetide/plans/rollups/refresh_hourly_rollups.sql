WITH stacked AS (
    SELECT 'domain_stats' AS table_name, * FROM {{hourly_domain_counts}}
    UNION ALL BY NAME
    SELECT 'bot_stats' AS table_name, time_start, domain, created_by_bots AS page_count
    FROM {{hourly_bot_counts}}
    UNION ALL BY NAME
    SELECT 'top_users' AS table_name, * FROM {{hourly_top_users}}
)
SELECT table_name, time_start, domain, user_id, user_name, page_count, page_titles
FROM stacked
JOIN {{report_hours}} USING (time_start)
