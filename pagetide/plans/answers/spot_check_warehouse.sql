WITH events AS MATERIALIZED (
    SELECT * EXCLUDE (event_date) FROM {{event_log_stream}}
), seen AS (
    SELECT 'final' AS stage, * FROM events
    UNION ALL
    SELECT 'midway', * FROM events
    WHERE seq <= (SELECT max(seq) FROM clean_messages WHERE epoch_us(published_at) < epoch_us(TIMESTAMP '2024-01-03'))
)
SELECT
    stage, 'event_log' AS table_name,
    row_number() OVER (PARTITION BY stage ORDER BY created_at DESC, seq DESC) AS row_rank, * EXCLUDE (stage)
FROM seen
QUALIFY row_rank <= 10
UNION ALL BY NAME
SELECT
    stage, 'pages_by_id' AS table_name, row_number() OVER (PARTITION BY stage ORDER BY page_id) AS row_rank,
    page_id, page_title, domain, created_at
FROM (SELECT * FROM seen QUALIFY seq = max(seq) OVER (PARTITION BY stage, page_id))
QUALIFY row_rank <= 5
UNION ALL BY NAME
SELECT
    stage, 'domains_created' AS table_name, row_number() OVER (PARTITION BY stage ORDER BY domain) AS row_rank,
    domain, created_at
FROM (SELECT * FROM seen QUALIFY seq = min(seq) OVER (PARTITION BY stage, domain))
QUALIFY row_rank <= 5
