SELECT
    date_trunc('hour', make_timestamp(epoch_us(received_at))) AS time_start,
    count(*) AS frame_count,
    count(*) FILTER (reason IS NULL OR reason IN ('incomplete', 'bad_time')) AS published_count,
    count(*) FILTER (reason IS NULL OR reason = 'bad_time') AS clean_count,
    count(*) FILTER (reason IS NULL) AS logged_count
FROM {{frame_verdicts}}
GROUP BY ALL
