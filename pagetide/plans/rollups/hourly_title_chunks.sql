WITH chunks AS (
    SELECT *, unnest(range((page_count + 99) // 100)) AS chunk FROM {{hourly_user_pages}}
)
SELECT
    time_start,
    user_id,
    user_name,
    chunk,
    least(page_count - 100 * chunk, 100) AS page_count,
    page_titles[100 * chunk + 1 : 100 * chunk + 100] AS page_titles
FROM chunks
