SELECT location_id, app_id, provider, ad_id, event, count(imei) AS count, strftime(event_time, '%Y-%m-%d') AS pt
FROM log_rows
WHERE event_time IS NOT NULL
GROUP BY ALL
