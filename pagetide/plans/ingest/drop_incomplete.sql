SELECT *
FROM {{flatten_events}}
WHERE domain IS NOT NULL AND created_at IS NOT NULL AND user_id IS NOT NULL
    AND page_id IS NOT NULL AND page_title IS NOT NULL
