SELECT seq, reason, CASE WHEN reason = 'incomplete' THEN lacking END AS missing_fields
FROM {{frame_verdicts}}
WHERE reason IS NOT NULL
