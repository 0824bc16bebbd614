WITH documents AS (
    SELECT fields.*, CASE WHEN is_object THEN try(decode(value)) END AS doc
    FROM {{raw_event_fields}} AS fields
    JOIN raw_messages USING (seq)
    WHERE origin = 'topic'
)
SELECT
    seq,
    CASE WHEN is_object THEN struct_pack(
        meta := CASE WHEN json_type(doc, '$.meta') = 'OBJECT' THEN struct_pack(domain, dt := created_at) END,
        page_id := page_id,
        page_title := page_title,
        comment := comment,
        page_is_redirect := is_redirect,
        performer := CASE WHEN json_type(doc, '$.performer') = 'OBJECT'
            THEN struct_pack(user_id := user_id, user_text := user_name, user_is_bot := user_is_bot) END
    ) END AS payload
FROM documents
