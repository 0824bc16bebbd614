SELECT time_start, time_end, domain_stats AS statistics
FROM {{reports_by_origin}}
WHERE origin = 'log'
ORDER BY time_start
