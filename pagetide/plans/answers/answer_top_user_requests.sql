WITH asked AS (
    SELECT
        request_id,
        date_trunc('hour', make_timestamp(epoch_us(requested_at))) - to_hours(unnest(range(2, 8))) AS time_start
    FROM api_requests
    WHERE endpoint = 'top_users'
),
lists AS (
    SELECT time_start, list(struct_pack(user_id, user_name, page_count) ORDER BY user_rank) AS users
    FROM {{hourly_top_users}}
    GROUP BY time_start
)
SELECT request_id, time_start, time_start + INTERVAL 1 HOUR AS time_end, coalesce(users, []) AS users
FROM asked
LEFT JOIN lists USING (time_start)
