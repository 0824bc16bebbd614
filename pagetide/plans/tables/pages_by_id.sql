SELECT page_id, page_title, domain, created_at AS dt
FROM {{logged_events}}
QUALIFY seq = max(seq) OVER (PARTITION BY page_id)
