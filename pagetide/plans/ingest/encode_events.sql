-- Merging into an empty object leaves out the null fields.
SELECT
    seq,
    CAST(json_merge_patch('{}', to_json(struct_pack(
        domain, created_at, page_id, page_title, comment, is_redirect, user_id, user_name, user_is_bot
    ))) AS VARCHAR) AS value
FROM {{drop_incomplete}}
