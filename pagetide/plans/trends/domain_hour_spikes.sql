WITH per_user AS (
    SELECT date_trunc('hour', created_at) AS time_start, domain, user_id, count(*) AS pages
    FROM {{logged_events}}
    GROUP BY ALL
),
per_hour AS (
    SELECT
        time_start,
        domain,
        CAST(sum(pages) AS BIGINT) AS page_count,
        first(user_id ORDER BY pages DESC, user_id) AS top_user_id,
        max(pages) AS top_page_count
    FROM per_user
    GROUP BY ALL
),
judged AS (
    SELECT *, (
        SELECT CAST(coalesce(sum(earlier.page_count), 0) AS BIGINT)
        FROM per_hour AS earlier
        WHERE earlier.domain = this.domain
            AND earlier.time_start >= this.time_start - INTERVAL 24 HOUR
            AND earlier.time_start < this.time_start
    ) AS prior_count
    FROM per_hour AS this
    WHERE time_start >= (SELECT min(time_start) FROM per_hour) + INTERVAL 24 HOUR
)
SELECT time_start, domain, page_count, prior_count, top_user_id, top_page_count
FROM judged
WHERE page_count >= 10 AND 6 * page_count >= prior_count
