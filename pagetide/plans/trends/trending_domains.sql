WITH counts AS (
    SELECT
        domain,
        count(*) FILTER (event_date = DATE '2024-01-03') AS current_count,
        count(*) FILTER (event_date = DATE '2024-01-02') AS previous_count
    FROM {{append_event_log}}
    WHERE event_date IN (DATE '2024-01-02', DATE '2024-01-03') AND hour(created_at) BETWEEN 5 AND 10
    GROUP BY domain
)
SELECT
    *,
    current_count - previous_count AS count_change,
    count_change / nullif(previous_count, 0) AS growth,
    CAST(row_number() OVER (ORDER BY count_change DESC, domain) AS INTEGER) AS trend_rank
FROM counts
