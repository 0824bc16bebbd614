SELECT time_start, time_end, domain, page_count
FROM {{report_hours}}
LEFT JOIN {{hourly_domain_counts}} USING (time_start)
