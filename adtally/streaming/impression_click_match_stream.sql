SELECT c.partition_no, c.msg_offset, c.imei, c.ad_id, c.event_time AS clicked_at, max(i.event_time) AS shown_at
FROM messages c
LEFT JOIN messages i
    ON i.event = '100' AND i.imei = c.imei AND i.ad_id = c.ad_id
    AND i.event_time BETWEEN c.event_time - INTERVAL 1800 SECOND AND c.event_time
WHERE c.event = '101' AND c.imei IS NOT NULL AND c.ad_id IS NOT NULL AND c.event_time IS NOT NULL
GROUP BY ALL
