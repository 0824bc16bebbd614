WITH documents AS (
    SELECT seq, CASE WHEN is_object THEN try(decode(value)) END AS doc
    FROM {{raw_event_fields}}
    JOIN raw_messages USING (seq)
    WHERE origin = 'topic'
),
parents AS (
    SELECT seq, member.key AS field_path, member.type, member.value FROM documents, json_each(doc) AS member
),
fields AS (
    SELECT seq, field_path, type FROM parents
    UNION ALL
    SELECT seq, field_path || '.' || child.key, child.type
    FROM parents, json_each(parents.value) AS child
    WHERE parents.type = 'OBJECT'
)
SELECT
    field_path,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
        ELSE 'number'
    END AS json_type,
    count(DISTINCT seq) AS message_count,
    min(seq) AS first_seq,
    max(seq) AS last_seq
FROM fields
GROUP BY ALL
