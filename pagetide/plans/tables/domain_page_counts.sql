SELECT domain, count(*) AS page_count FROM page_log GROUP BY domain
