WITH judged AS (
    SELECT
        CAST(created_at AS DATE) AS event_date, domain, user_id,
        CAST(seq = min(seq) OVER (PARTITION BY domain, page_id) AS BIGINT) AS kept, 1 - kept AS removed
    FROM {{logged_events}}
), entries AS (
    SELECT 'event_log' AS table_name, event_date, NULL AS domain, NULL AS user_id, kept, removed FROM judged
    UNION ALL SELECT 'domain_page_counts', NULL, domain, NULL, kept, removed FROM judged
    UNION ALL SELECT 'domain_page_counts', NULL, domain, NULL, page_count, 0 FROM stored_domain_counts
    UNION ALL SELECT 'user_page_counts_by_date', event_date, NULL, user_id, kept, removed FROM judged
    UNION ALL SELECT 'user_page_counts_by_date', dt, NULL, user_id, page_count, 0 FROM stored_user_days
)
SELECT
    table_name, event_date, domain, user_id,
    CAST(sum(kept) AS BIGINT) AS page_count, CAST(sum(removed) AS BIGINT) AS removed_count
FROM entries
GROUP BY ALL
