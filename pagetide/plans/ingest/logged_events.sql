-- The event log, with times as UTC values without a zone.
SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at)
FROM page_log
