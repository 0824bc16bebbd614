SELECT
    'page_by_id' AS endpoint,
    CAST(NULL AS BIGINT) AS user_id,
    asked.page_id,
    CASE WHEN page.page_id IS NULL THEN 'Not found' ELSE page_title END AS page_title,
    CASE WHEN page.page_id IS NULL THEN '' ELSE domain END AS domain,
    CASE WHEN page.page_id IS NULL THEN 'N/A' ELSE replace(strftime(dt, '%Y-%m-%dT%H:%M:%S.%g000'), '.000000', '') END AS dt
FROM (SELECT DISTINCT page_id FROM api_requests WHERE endpoint = 'page_by_id' AND page_id IS NOT NULL) AS asked
LEFT JOIN {{upsert_pages}} AS page ON page.page_id = asked.page_id
UNION ALL
SELECT 'pages_by_user', user_id, page_id, NULL, NULL, dt FROM {{lookup_user_pages}}
