WITH copies AS (
    SELECT user_id, time_start, time_start - to_hours(unnest(range(6))) AS window_start
    FROM (SELECT user_id, date_trunc('hour', created_at) AS time_start FROM {{logged_events}})
)
SELECT
    window_start,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, user_id) AS INTEGER) AS user_rank,
    user_id,
    count(*) AS page_count,
    CAST(count(DISTINCT time_start) AS INTEGER) AS active_hours
FROM copies
GROUP BY window_start, user_id
QUALIFY user_rank <= 20
