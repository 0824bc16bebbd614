SELECT
    page_id,
    count(DISTINCT domain) AS domain_count,
    list(DISTINCT domain ORDER BY domain) AS domains,
    count(*) AS event_count,
    arg_max(domain, seq) AS winning_domain,
    arg_max(page_title, seq) AS winning_title
FROM page_log
GROUP BY page_id
HAVING domain_count > 1
