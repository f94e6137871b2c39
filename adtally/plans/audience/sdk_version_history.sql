WITH versions AS (
    SELECT imei, coalesce(app_id, '0') AS app_id, event_time, max(sdk_version) AS sdk_version
    FROM log_rows
    WHERE imei IS NOT NULL AND sdk_version IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM versions
    QUALIFY sdk_version IS DISTINCT FROM lag(sdk_version) OVER (PARTITION BY imei, app_id ORDER BY event_time)
)
SELECT
    imei, app_id, row_number() OVER w AS period_no, sdk_version,
    event_time AS valid_from, lead(event_time) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY imei, app_id ORDER BY event_time)
