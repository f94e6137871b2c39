SELECT
    sdk_version, brand, count(*) AS row_count, count(skew) AS measured,
    count(*) FILTER (skew > 300000) AS ahead, count(*) FILTER (skew < -300000) AS behind,
    list(skew ORDER BY skew NULLS LAST)[(count(skew) + 1) // 2] AS median_skew_ms
FROM (
    SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{1,15}') THEN time::BIGINT - epoch_ms(event_time) END AS skew
    FROM log_rows
)
GROUP BY sdk_version, brand
