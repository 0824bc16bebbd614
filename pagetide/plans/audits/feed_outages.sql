WITH arrivals AS (
    SELECT DISTINCT make_timestamp(epoch_us(received_at)) AS gap_end FROM feed_frames WHERE event = 'message'
),
gaps AS (
    SELECT lag(gap_end) OVER (ORDER BY gap_end) AS gap_start, gap_end FROM arrivals
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM gaps
WHERE gap_end >= gap_start + INTERVAL 600 SECOND
