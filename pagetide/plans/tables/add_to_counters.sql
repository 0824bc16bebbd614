SELECT domain, coalesce(stored.page_count, 0) + coalesce(logged.page_count, 0) AS page_count
FROM stored_domain_counts AS stored
FULL JOIN {{domain_page_counts}} AS logged USING (domain)
