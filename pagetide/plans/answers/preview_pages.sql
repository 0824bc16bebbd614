SELECT page_id, page_title, domain, make_timestamp(epoch_us(dt)) AS dt
FROM stored_pages
ORDER BY page_id
LIMIT 5
