WITH used AS (
    SELECT imei, ad_id, coalesce(app_id, '0') AS app_id, event, floor(epoch(event_time))::BIGINT AS instant
    FROM log_rows
    WHERE imei IS NOT NULL AND ad_id IS NOT NULL AND event_time IS NOT NULL
),
installs AS (SELECT imei, ad_id, app_id, min(instant) AS installed FROM used WHERE event = '803' GROUP BY ALL),
delays AS (
    SELECT app_id, min(installed - instant) AS delay
    FROM installs JOIN used USING (imei, ad_id, app_id)
    WHERE event = '101' AND instant <= installed
    GROUP BY imei, ad_id, app_id
)
SELECT
    app_id, count(*) AS installs, count(*) FILTER (delay < 10) AS under_10s,
    list(delay ORDER BY delay)[(count(*) + 9) // 10] AS p10_seconds,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_seconds,
    list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM delays
GROUP BY app_id
