SELECT * EXCLUDE (origin, is_object, event_id)
FROM {{raw_event_fields}}
WHERE origin = 'topic'
