WITH daily AS (
    SELECT event_date, domain, count(*) AS page_count FROM {{append_event_log}} GROUP BY ALL
),
grid AS (
    SELECT domain, unnest((SELECT list(DISTINCT event_date) FROM daily)) AS event_date
    FROM (SELECT domain FROM daily UNION SELECT domain FROM stored_domain_counts)
),
totals AS (
    SELECT
        event_date,
        domain,
        coalesce(daily.page_count, 0) AS page_count,
        CAST(
            coalesce(stored.page_count, 0)
            + coalesce(sum(daily.page_count) OVER (PARTITION BY domain ORDER BY event_date), 0) AS BIGINT
        ) AS total_count
    FROM grid
    LEFT JOIN daily USING (event_date, domain)
    LEFT JOIN stored_domain_counts AS stored USING (domain)
)
SELECT *, CAST(rank() OVER (PARTITION BY event_date ORDER BY total_count DESC) AS INTEGER) AS domain_rank
FROM totals
