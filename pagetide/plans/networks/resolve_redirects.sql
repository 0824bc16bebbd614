WITH RECURSIVE current_pages AS (
    SELECT domain, page_title, target_title
    FROM {{redirect_targets}}
    QUALIFY seq = max(seq) OVER (PARTITION BY domain, page_title)
),
walks(domain, page_title, reached, visited) AS (
    SELECT domain, page_title, target_title, [page_title] FROM current_pages WHERE target_title IS NOT NULL
    UNION ALL
    SELECT walks.domain, walks.page_title, page.target_title, list_append(visited, reached)
    FROM walks
    JOIN current_pages AS page ON page.domain = walks.domain AND page.page_title = reached
    WHERE page.target_title IS NOT NULL AND NOT list_contains(visited, reached)
),
ends AS (
    SELECT *, list_contains(visited, reached) AS loops
    FROM walks
    QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY domain, page_title)
)
SELECT
    ends.domain,
    ends.page_title,
    CASE WHEN loops THEN 'loop' WHEN page.page_title IS NULL THEN 'broken' ELSE 'resolved' END AS status,
    CASE WHEN NOT loops THEN reached END AS final_title,
    CASE WHEN NOT loops THEN CAST(len(visited) AS INTEGER) END AS hops
FROM ends
LEFT JOIN current_pages AS page ON page.domain = ends.domain AND page.page_title = reached
