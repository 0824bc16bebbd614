WITH RECURSIVE anchored AS (
    SELECT DISTINCT user_id, min(user_id) OVER (PARTITION BY domain, page_title) AS anchor
    FROM page_log
    WHERE NOT user_is_bot AND page_title <> ''
    QUALIFY user_id <> anchor
),
links AS (
    SELECT user_id AS a, anchor AS b FROM anchored UNION SELECT anchor, user_id FROM anchored
),
reach(user_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reach JOIN links ON a = user_id WHERE origin < b
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY user_id
