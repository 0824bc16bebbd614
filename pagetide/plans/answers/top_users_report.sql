SELECT time_start, time_end, top_users AS users
FROM {{reports_by_origin}}
WHERE origin = 'log'
ORDER BY time_start
