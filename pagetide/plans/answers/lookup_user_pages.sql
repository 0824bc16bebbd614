SELECT user_id, page_id, replace(strftime(dt, '%Y-%m-%dT%H:%M:%S.%g000'), '.000000', '') AS dt
FROM {{pages_by_user}}
WHERE user_id IN (SELECT user_id FROM api_requests WHERE endpoint = 'pages_by_user')
ORDER BY user_id, page_id
