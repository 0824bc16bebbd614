SELECT time_start, time_end, bot_stats AS statistics
FROM {{reports_by_origin}}
WHERE origin = 'log'
ORDER BY time_start
