SELECT
    coalesce(app_id, '0') AS app_id, strftime(event_time + INTERVAL 8 HOUR, '%Y-%m-%d') AS local_day,
    count(imei) AS event_count, count(DISTINCT imei) AS active_user_count
FROM log_rows
WHERE event_time IS NOT NULL
GROUP BY ALL
