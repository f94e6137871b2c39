SELECT
    sdk_version, arrived_at::DATE::VARCHAR AS arrival_day, count(*) AS messages,
    count(*) - count(imei) AS without_user,
    count(*) - count(event_time) AS without_time,
    count(*) - count(id) AS without_id,
    count(*) - count(*) FILTER (event IN ('100', '101', '102', '103', '801', '802', '803', '804')) AS other_events,
    count(*) FILTER (event_time::DATE <= arrived_at::DATE - 2) AS stale,
    count(id) FILTER (arrival > 1 OR id IN (SELECT uuid FROM ad_log_archive)) AS resent
FROM (
    SELECT
        *, CASE WHEN trim(uuid, '0-') <> '' THEN uuid END AS id,
        row_number() OVER (PARTITION BY uuid ORDER BY arrived_at, partition_no, msg_offset) AS arrival
    FROM messages
)
WHERE body IS NOT NULL
GROUP BY sdk_version, arrival_day
