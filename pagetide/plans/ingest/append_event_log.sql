SELECT *, CAST(created_at AS DATE) AS event_date
FROM {{logged_events}}
