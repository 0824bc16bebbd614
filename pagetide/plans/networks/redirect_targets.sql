-- The event log with the title that each event redirects to, if any.
SELECT *, nullif(regexp_extract(comment, '(?s)^Redirect to \[\[(.*)\]\]$', 1), '') AS target_title
FROM {{logged_events}}
