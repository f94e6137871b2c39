-- The UTC time written in a text, or null if the text is unreadable.
CASE WHEN regexp_full_match(trim($text), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?') THEN
    try_cast(regexp_replace(trim($text), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    - coalesce(try_cast(ltrim(regexp_extract(trim($text), '[+-]\d\d:\d\d$'), '+') AS INTERVAL), INTERVAL 0 HOUR)
END
