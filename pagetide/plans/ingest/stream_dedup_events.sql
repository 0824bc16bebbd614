SELECT seq, make_timestamp(epoch_us(published_at)) AS published_at, event_id
FROM {{raw_event_fields}}
JOIN raw_messages USING (seq)
WHERE origin = 'topic' AND is_object
QUALIFY event_id IS NULL OR seq = min(seq) OVER (PARTITION BY event_id)
