WITH marked AS (
    SELECT
        *,
        created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 30 MINUTE AS is_new
    FROM {{logged_events}}
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY created_at) AS number FROM marked
)
SELECT
    user_id,
    min(created_at) AS session_start,
    max(created_at) AS session_end,
    count(*) AS page_count,
    count(DISTINCT domain) AS domain_count
FROM numbered
GROUP BY user_id, number
