WITH begun AS (
    SELECT imei, ad_id, min(event_time) AS begun_at
    FROM messages
    WHERE event = '801' AND imei IS NOT NULL AND ad_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
ended AS (
    SELECT b.imei, b.ad_id, b.begun_at, min(d.event_time) AS done_at
    FROM begun b
    LEFT JOIN messages d ON d.event = '802' AND d.imei = b.imei AND d.ad_id = b.ad_id AND d.event_time >= b.begun_at
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN done_at <= begun_at + INTERVAL 1800 SECOND THEN 'done'
        WHEN done_at IS NOT NULL THEN 'slow'
        WHEN (SELECT max(arrived_at) FROM messages) > begun_at + INTERVAL 1800 SECOND THEN 'stalled'
        ELSE 'running'
    END AS status
FROM ended
