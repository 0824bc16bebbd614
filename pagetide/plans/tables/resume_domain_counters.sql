SELECT domain, coalesce(stored.page_count, 0) + coalesce(streamed.page_count, 0) AS page_count
FROM stored_domain_counts AS stored
FULL JOIN (SELECT domain, count(*) AS page_count FROM {{clean_topic_events}} GROUP BY domain) AS streamed
USING (domain)
