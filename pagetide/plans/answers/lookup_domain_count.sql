SELECT request_id, domain, coalesce(page_count, 0) AS page_count
FROM api_requests
LEFT JOIN {{domain_page_counts}} USING (domain)
WHERE endpoint = 'domain_count' AND domain IS NOT NULL
