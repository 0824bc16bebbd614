-- The three hourly reports, once for the events in the log and once for those in the feed's frames.
WITH page_events AS (
    SELECT 'log' AS origin, *, date_trunc('hour', created_at) AS time_start FROM {{logged_events}}
    UNION ALL BY NAME
    SELECT 'feed' AS origin, *, date_trunc('hour', created_at) AS time_start FROM {{backfill_event_log}}
),
domain_lists AS (
    SELECT
        origin,
        time_start,
        list(struct_pack(domain, page_count) ORDER BY domain) AS domain_stats,
        list(struct_pack(domain, created_by_bots) ORDER BY domain) FILTER (created_by_bots > 0) AS bot_stats
    FROM (
        SELECT origin, time_start, domain, count(*) AS page_count, count(*) FILTER (user_is_bot) AS created_by_bots
        FROM page_events GROUP BY ALL
    )
    GROUP BY ALL
),
user_lists AS (
    SELECT
        origin,
        time_start,
        list(
            struct_pack(user_id, user_name, page_count, page_titles) ORDER BY page_count DESC, user_id, user_name
        )[1:20] AS top_users
    FROM (
        SELECT
            origin, time_start, user_id, user_name,
            count(*) AS page_count,
            list(page_title ORDER BY seq) AS page_titles
        FROM page_events WHERE user_name IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    origin,
    strftime(time_start, '%Y-%m-%dT%H:%M:%S') AS time_start,
    strftime(time_end, '%Y-%m-%dT%H:%M:%S') AS time_end,
    coalesce(domain_stats, []) AS domain_stats,
    coalesce(bot_stats, []) AS bot_stats,
    coalesce(top_users, []) AS top_users
FROM (SELECT *, unnest(['log', 'feed']) AS origin FROM {{report_hours}})
LEFT JOIN domain_lists USING (origin, time_start)
LEFT JOIN user_lists USING (origin, time_start)
