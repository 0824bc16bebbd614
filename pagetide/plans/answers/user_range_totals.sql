SELECT user_id, count(*) AS page_count
FROM {{logged_events}}
WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-01-02' AND DATE '2024-01-04'
GROUP BY user_id
