WITH created AS (
    SELECT * FROM {{logged_events}} QUALIFY seq = min(seq) OVER (PARTITION BY domain, page_id)
)
SELECT
    domain,
    page_id,
    page_title,
    user_id,
    CAST(row_number() OVER same_title AS INTEGER) AS creation_number,
    lag(page_id) OVER same_title AS previous_page_id,
    lag(user_id) OVER same_title AS previous_user_id,
    (epoch_us(created_at) - epoch_us(lag(created_at) OVER same_title)) // 1000000 AS gap_seconds
FROM created
WHERE page_title <> ''
WINDOW same_title AS (PARTITION BY domain, page_title ORDER BY created_at, seq)
QUALIFY creation_number > 1
