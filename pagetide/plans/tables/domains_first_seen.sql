SELECT domain, arg_min(created_at, seq) AS created_at
FROM {{logged_events}}
GROUP BY domain
