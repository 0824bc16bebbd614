WITH stored AS (
    SELECT make_timestamp(epoch_us(time_start)) AS time_start, domain, CAST(page_count AS BIGINT) AS stored_count
    FROM stored_domain_hours
),
logged AS (
    SELECT * FROM {{hourly_domain_counts}} WHERE time_start IN (SELECT time_start FROM stored)
)
SELECT
    time_start,
    domain,
    stored_count,
    coalesce(page_count, 0) AS log_count,
    CASE
        WHEN stored_count IS NULL THEN 'missing'
        WHEN page_count IS NULL THEN 'orphan'
        WHEN stored_count < page_count THEN 'too_low'
        ELSE 'too_high'
    END AS status
FROM stored
FULL JOIN logged USING (time_start, domain)
WHERE stored_count IS DISTINCT FROM page_count
