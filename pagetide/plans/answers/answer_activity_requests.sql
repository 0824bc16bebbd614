WITH asked AS (
    SELECT request_id, start_date, end_date
    FROM api_requests
    WHERE endpoint = 'user_activity' AND start_date IS NOT NULL AND end_date IS NOT NULL
),
totals AS (
    SELECT start_date, end_date, user_id, CAST(sum(page_count) AS BIGINT) AS pages
    FROM (SELECT DISTINCT start_date, end_date FROM asked)
    JOIN {{user_daily_counts}} ON dt BETWEEN start_date AND end_date
    GROUP BY ALL
),
answers AS (
    SELECT
        start_date,
        end_date,
        CAST(sum(pages) AS BIGINT) AS page_count,
        count(*) AS user_count,
        list(
            struct_pack(user_id := user_id, user_name := coalesce(user_name, 'Unknown'), page_count := pages)
            ORDER BY pages DESC, user_id
        )[1:20] AS top_users
    FROM totals
    JOIN {{latest_user_names}} USING (user_id)
    GROUP BY start_date, end_date
)
SELECT
    request_id,
    coalesce(page_count, 0) AS page_count,
    coalesce(user_count, 0) AS user_count,
    coalesce(top_users, []) AS top_users
FROM asked
LEFT JOIN answers USING (start_date, end_date)
