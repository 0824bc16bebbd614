-- For a lateral join: the UTC instant that the text created_at spells, or null.
SELECT CASE WHEN part.clock <> '' THEN
    TRY_CAST(part.clock AS TIMESTAMP) - to_minutes(coalesce(
        TRY_CAST(part.sign || part.hours AS INTEGER) * 60 + TRY_CAST(part.sign || part.minutes AS INTEGER), 0
    ))
END AS instant
FROM (
    SELECT regexp_extract(
        created_at,
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?$',
        ['clock', 'sign', 'hours', 'minutes']
    ) AS part
)
