SELECT
    domain,
    coalesce(
        nullif(regexp_extract(page_title, '^(Talk|User|User_talk|File|Category|Template|Draft):', 1), ''), 'Main'
    ) AS title_namespace,
    count(*) AS page_count,
    count(*) FILTER (is_redirect) AS redirect_count,
    count(*) FILTER (user_is_bot) AS created_by_bots
FROM {{clean_topic_events}}
GROUP BY ALL
