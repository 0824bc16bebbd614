-- Every feed frame with its fields and the first check that it fails, if any.
WITH frames AS (
    SELECT
        *,
        concat_ws(
            ',',
            CASE WHEN domain IS NULL THEN 'domain' END,
            CASE WHEN created_at IS NULL THEN 'created_at' END,
            CASE WHEN user_id IS NULL THEN 'user_id' END,
            CASE WHEN page_id IS NULL THEN 'page_id' END,
            CASE WHEN page_title IS NULL THEN 'page_title' END
        ) AS lacking
    FROM {{raw_event_fields}}
    JOIN feed_frames USING (seq), LATERAL {{readable_time}}
    WHERE origin = 'feed'
)
SELECT
    *,
    CASE
        WHEN event IS DISTINCT FROM 'message' THEN 'wrong_type'
        WHEN data IS NULL OR regexp_full_match(data, '[[:space:]]*') THEN 'blank'
        WHEN NOT json_valid(data) THEN 'bad_json'
        WHEN lacking <> '' THEN 'incomplete'
        WHEN instant IS NULL THEN 'bad_time'
    END AS reason
FROM frames
