WITH marked AS (
    SELECT *, user_name IS DISTINCT FROM lag(user_name) OVER (PARTITION BY user_id ORDER BY seq) AS is_new
    FROM {{logged_events}}
    WHERE user_name IS NOT NULL
),
numbered AS (
    SELECT *, CAST(count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY seq) AS INTEGER) AS name_version
    FROM marked
)
SELECT
    user_id,
    name_version,
    user_name,
    min(seq) AS from_seq,
    lead(min(seq)) OVER (PARTITION BY user_id ORDER BY name_version) AS until_seq,
    arg_min(created_at, seq) AS first_created_at,
    count(*) AS event_count
FROM numbered
GROUP BY user_id, name_version, user_name
