SELECT * FROM {{pages_by_id}}
UNION ALL
SELECT page_id, page_title, domain, make_timestamp(epoch_us(dt))
FROM stored_pages
WHERE page_id NOT IN (SELECT page_id FROM page_log)
