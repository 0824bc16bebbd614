SELECT
    request_id,
    page_id,
    coalesce(page.page_title, 'Not found') AS page_title,
    coalesce(page.domain, '') AS domain,
    coalesce(replace(strftime(page.dt, '%Y-%m-%dT%H:%M:%S.%g000'), '.000000', ''), 'N/A') AS dt
FROM api_requests
LEFT JOIN {{pages_by_id}} AS page USING (page_id)
WHERE endpoint = 'page_by_id' AND page_id IS NOT NULL
