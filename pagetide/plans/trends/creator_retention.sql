WITH humans AS (
    SELECT user_id, event_date FROM {{append_event_log}} WHERE NOT user_is_bot
),
members AS (
    SELECT user_id, min(event_date) AS cohort_date, count(*) OVER (PARTITION BY min(event_date)) AS cohort_size
    FROM humans
    GROUP BY user_id
)
SELECT
    cohort_date,
    CAST(event_date - cohort_date AS INTEGER) AS day_offset,
    cohort_size,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) / cohort_size AS retention
FROM humans
JOIN members USING (user_id)
GROUP BY cohort_date, day_offset, cohort_size
