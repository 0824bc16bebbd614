WITH creators AS (
    SELECT domain, user_id, count(*) OVER (PARTITION BY domain) AS users
    FROM (SELECT DISTINCT domain, user_id FROM page_log WHERE NOT user_is_bot)
)
SELECT
    a.domain AS domain_a,
    b.domain AS domain_b,
    a.users AS users_a,
    b.users AS users_b,
    count(*) AS shared_users,
    count(*) / (a.users + b.users - count(*)) AS jaccard
FROM creators AS a
JOIN creators AS b ON a.user_id = b.user_id AND a.domain < b.domain
GROUP BY a.domain, b.domain, a.users, b.users
