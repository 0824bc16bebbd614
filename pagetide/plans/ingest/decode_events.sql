WITH documents AS (
    SELECT seq, CASE WHEN json_valid(value) THEN value END AS doc FROM clean_messages
)
SELECT
    seq,
    json_extract_string(doc, '$.domain') AS domain,
    json_extract_string(doc, '$.created_at') AS created_at,
    CASE WHEN json_type(doc, '$.page_id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(doc, '$.page_id') AS BIGINT) END AS page_id,
    json_extract_string(doc, '$.page_title') AS page_title,
    json_extract_string(doc, '$.comment') AS comment,
    CASE WHEN json_type(doc, '$.is_redirect') = 'BOOLEAN'
        THEN json_extract_string(doc, '$.is_redirect') = 'true' END AS is_redirect,
    CASE WHEN json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(doc, '$.user_id') AS BIGINT) END AS user_id,
    json_extract_string(doc, '$.user_name') AS user_name,
    json_extract_string(doc, '$.user_is_bot') AS user_is_bot
FROM documents
