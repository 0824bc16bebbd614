WITH visits AS (
    SELECT DISTINCT event_date, domain, user_id FROM {{append_event_log}} WHERE NOT user_is_bot
),
classed AS (
    SELECT
        *,
        EXISTS (
            FROM visits AS earlier WHERE earlier.user_id = this.user_id AND earlier.event_date < this.event_date
        ) AS seen,
        EXISTS (
            FROM visits AS earlier
            WHERE earlier.user_id = this.user_id AND earlier.event_date < this.event_date
                AND earlier.domain = this.domain
        ) AS seen_here
    FROM visits AS this
)
SELECT
    event_date,
    domain,
    count(*) AS active_users,
    count(*) FILTER (NOT seen) AS new_users,
    count(*) FILTER (seen AND NOT seen_here) AS arriving_users,
    count(*) FILTER (seen_here) AS returning_users
FROM classed
GROUP BY event_date, domain
