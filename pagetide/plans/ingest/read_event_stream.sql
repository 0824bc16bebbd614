SELECT seq, make_timestamp(epoch_us(published_at)) AS published_at, hex(value) AS value
FROM raw_messages
