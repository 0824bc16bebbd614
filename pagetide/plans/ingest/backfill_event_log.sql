SELECT
    seq, domain, instant AS created_at, page_id, page_title, user_id, user_name,
    coalesce(comment, '') AS comment,
    coalesce(user_is_bot, false) AS user_is_bot,
    CAST(instant AS DATE) AS event_date
FROM {{frame_verdicts}}
WHERE reason IS NULL
