SELECT * EXCLUDE (origin) FROM {{reports_by_origin}} WHERE origin = 'feed' ORDER BY time_start
