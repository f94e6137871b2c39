WITH installs AS (
    SELECT DISTINCT imei, ad_id, event_time AS installed_at
    FROM log_rows
    WHERE event = '803' AND imei IS NOT NULL AND ad_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT i.imei, i.ad_id, installed_at, c.event_time AS clicked_at, c.app_id, c.location_id
FROM installs i
LEFT JOIN log_rows c
    ON c.event = '101' AND c.imei = i.imei AND c.ad_id = i.ad_id
    AND c.event_time BETWEEN installed_at - INTERVAL 604800 SECOND AND installed_at
QUALIFY row_number() OVER (
    PARTITION BY i.imei, i.ad_id, installed_at ORDER BY c.event_time DESC, c.app_id NULLS LAST, c.location_id NULLS LAST
) = 1
