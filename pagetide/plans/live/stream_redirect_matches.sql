SELECT
    redirect.seq AS redirect_seq,
    target.seq AS target_seq,
    redirect.domain,
    redirect.target_title,
    (epoch_us(redirect.created_at) - epoch_us(target.created_at)) // 1000000 AS gap_seconds
FROM {{redirect_targets}} AS redirect
JOIN {{logged_events}} AS target ON target.domain = redirect.domain AND target.page_title = redirect.target_title
WHERE target.page_id <> redirect.page_id
    AND target.created_at BETWEEN redirect.created_at - INTERVAL 1 HOUR AND redirect.created_at
