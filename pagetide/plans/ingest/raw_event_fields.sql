-- The fields of every raw payload, from the raw topic and from the feed's frames.
WITH texts AS (
    SELECT 'topic' AS origin, seq, try(decode(value)) AS text FROM raw_messages
    UNION ALL
    SELECT 'feed', seq, data FROM feed_frames
),
documents AS (
    SELECT origin, seq, CASE WHEN json_valid(text) THEN text END AS doc FROM texts
)
SELECT
    origin,
    seq,
    coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
    json_extract_string(doc, '$.meta.id') AS event_id,
    json_extract_string(doc, '$.meta.domain') AS domain,
    json_extract_string(doc, '$.meta.dt') AS created_at,
    CASE WHEN json_type(doc, '$.page_id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(doc, '$.page_id') AS BIGINT) END AS page_id,
    json_extract_string(doc, '$.page_title') AS page_title,
    json_extract_string(doc, '$.comment') AS comment,
    CASE WHEN json_type(doc, '$.page_is_redirect') = 'BOOLEAN'
        THEN json_extract_string(doc, '$.page_is_redirect') = 'true' END AS is_redirect,
    CASE WHEN json_type(doc, '$.performer.user_id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(doc, '$.performer.user_id') AS BIGINT) END AS user_id,
    json_extract_string(doc, '$.performer.user_text') AS user_name,
    CASE WHEN json_type(doc, '$.performer.user_is_bot') = 'BOOLEAN'
        THEN json_extract_string(doc, '$.performer.user_is_bot') = 'true' END AS user_is_bot
FROM documents
