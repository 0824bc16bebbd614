WITH recomputed AS (
    SELECT time_start, domain, page_count FROM {{hourly_domain_counts}} JOIN {{report_hours}} USING (time_start)
),
stored AS (
    SELECT make_timestamp(epoch_us(time_start)) AS time_start, domain, page_count FROM stored_domain_hours
)
SELECT * FROM recomputed
UNION ALL
SELECT * FROM stored WHERE time_start NOT IN (SELECT time_start FROM recomputed)
