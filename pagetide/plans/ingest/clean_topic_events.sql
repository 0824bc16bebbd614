-- The usable events on the clean topic, with the two columns that the log does not keep.
SELECT
    seq, domain, instant AS created_at, page_id, page_title, user_id, user_name,
    coalesce(comment, '') AS comment,
    coalesce(lower(user_is_bot) = 'true', false) AS user_is_bot,
    CAST(instant AS DATE) AS event_date,
    is_redirect,
    make_timestamp(epoch_us(published_at)) AS published_at
FROM {{decode_events}}
JOIN clean_messages USING (seq), LATERAL {{readable_time}}
WHERE domain IS NOT NULL AND instant IS NOT NULL AND user_id IS NOT NULL
    AND page_id IS NOT NULL AND page_title IS NOT NULL
