-- The six hours of a report made at the default report time.
SELECT time_start, time_start + INTERVAL 1 HOUR AS time_end
FROM range(TIMESTAMP '2024-01-03 05:00:00', TIMESTAMP '2024-01-03 11:00:00', INTERVAL 1 HOUR) AS t(time_start)
