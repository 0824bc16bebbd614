-- In descending order, the count in place i is added n - i times and subtracted i - 1 times over all pairs.
WITH ranked AS (
    SELECT
        domain,
        pages,
        row_number() OVER busiest_first AS place,
        sum(pages) OVER busiest_first AS running,
        sum(pages) OVER (PARTITION BY domain) AS total,
        count(*) OVER (PARTITION BY domain) AS n
    FROM (SELECT domain, user_id, count(*) AS pages FROM page_log GROUP BY ALL)
    WINDOW busiest_first AS (PARTITION BY domain ORDER BY pages DESC, user_id)
)
SELECT
    domain,
    count(*) AS user_count,
    CAST(sum(pages) AS BIGINT) AS page_count,
    median(pages) AS median_pages,
    min(place) FILTER (2 * running >= total) AS users_for_half,
    sum(pages * (n - 2 * place + 1)) / (count(*) * sum(pages)) AS gini
FROM ranked
GROUP BY domain
