-- The six keyed tables stacked, once for the events in the log and once for those on the clean topic.
WITH page_events AS (
    SELECT 'log' AS origin, * FROM {{append_event_log}}
    UNION ALL BY NAME
    SELECT 'topic' AS origin, * FROM {{event_log_stream}}
),
stacked AS (
    SELECT origin, 'pages_by_user' AS table_name, user_id, page_id, created_at
    FROM page_events QUALIFY seq = max(seq) OVER (PARTITION BY origin, user_id, page_id)
    UNION ALL BY NAME
    SELECT origin, 'pages_by_id' AS table_name, page_id, page_title, domain, created_at
    FROM page_events QUALIFY seq = max(seq) OVER (PARTITION BY origin, page_id)
    UNION ALL BY NAME
    SELECT origin, 'users' AS table_name, user_id, user_name
    FROM page_events QUALIFY seq = max(seq) OVER (PARTITION BY origin, user_id)
    UNION ALL BY NAME
    SELECT origin, 'domains_created' AS table_name, domain, created_at
    FROM page_events QUALIFY seq = min(seq) OVER (PARTITION BY origin, domain)
    UNION ALL BY NAME
    SELECT origin, 'domain_page_counts' AS table_name, domain, count(*) AS page_count
    FROM page_events GROUP BY ALL
    UNION ALL BY NAME
    SELECT origin, 'user_page_counts_by_date' AS table_name, event_date, user_id, count(*) AS page_count
    FROM page_events GROUP BY ALL
)
SELECT origin, table_name, domain, user_id, page_id, event_date, page_title, user_name, created_at, page_count
FROM stacked
