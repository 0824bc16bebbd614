WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER timeline + INTERVAL 5 MINUTE AS is_new
    FROM {{filter_bots}}
    WINDOW timeline AS (PARTITION BY user_id, domain ORDER BY created_at)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id, domain ORDER BY created_at) AS number
    FROM marked
)
SELECT user_id, domain, min(created_at) AS run_start, max(created_at) AS run_end, count(*) AS page_count
FROM numbered
GROUP BY user_id, domain, number
