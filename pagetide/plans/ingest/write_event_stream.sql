SELECT
    seq,
    CAST(json_merge_patch('{}', json_object(
        'domain', domain,
        'created_at', replace(CAST(created_at AS VARCHAR), ' ', 'T') || 'Z',
        'page_id', page_id,
        'page_title', page_title,
        'comment', comment,
        'is_redirect', comment LIKE 'Redirect to [[_%]]',
        'user_id', user_id,
        'user_name', user_name,
        'user_is_bot', user_is_bot
    )) AS VARCHAR) AS value
FROM {{logged_events}}
