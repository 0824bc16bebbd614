WITH creations AS (
    SELECT DISTINCT user_id, domain, page_id, created_at
    FROM {{logged_events}}
    WHERE user_id NOT IN (SELECT user_id FROM page_log WHERE user_is_bot)
),
counted AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY user_id ORDER BY epoch_us(created_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
        ) AS recent
    FROM creations
)
SELECT
    user_id,
    max(recent) AS peak_count,
    first(created_at ORDER BY recent DESC, created_at) AS peak_at,
    count(*) AS page_count
FROM counted
GROUP BY user_id
HAVING peak_count >= 8
