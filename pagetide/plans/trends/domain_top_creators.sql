SELECT
    domain,
    CAST(row_number() OVER (PARTITION BY domain ORDER BY page_count DESC, user_id) AS INTEGER) AS user_rank,
    user_id,
    coalesce(user_name, 'Unknown') AS user_name,
    page_count,
    page_count / sum(page_count) OVER (PARTITION BY domain) AS domain_share
FROM (SELECT domain, user_id, count(*) AS page_count FROM page_log WHERE NOT user_is_bot GROUP BY ALL)
JOIN {{latest_user_names}} USING (user_id)
QUALIFY user_rank <= 20
